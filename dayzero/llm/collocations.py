"""Top bigram and trigram collocations, found by best-first branch and bound.

A phrase with count a, split into parts with counts l and r, scores a * a / (l * r), using its
lowest-scoring split. A phrase is never more frequent than its prefix or its suffix, so the split
after the first word has the upper bound f(prefix) / f(first word).

That bound is 1 for every unigram, so all unigrams are expanded into bigrams at once. The bigrams
form the frontier and are expanded into trigrams iteratively, highest bounds first, until no
remaining bound reaches its language's top-k score threshold. Most trigrams are never counted.
"""

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from dayzero.functions.expressions import Sql, named_columns, value_if
from dayzero.llm.phrase_counts import (
    BLOCK_BYTES,
    extension_counts,
    count_unigrams_and_bigrams,
)
from dayzero.operators.running import with_prefix_sums
from dayzero.operators.skew import salted_join
from dayzero.sources.workspace import fresh_path, written

log = logging.getLogger(__name__)

SCALE = 1_000_000
CANDIDATE_COLUMNS = ["lang", "phrase", "a", "l", "r", "score"]
# Each iteration scans the corpus, so it expands extra bigrams to allow for candidates it will drop.
# It goes down to the score at rank `limit * LOOKAHEAD`, and that rank grows by the same factor in
# each later iteration.
LOOKAHEAD = 4
MAX_BROADCAST_LANGUAGES = 100_000

LanguageJoin = Callable[[DataFrame, DataFrame], DataFrame]


def top_collocations(
    docs: DataFrame,
    limit: int = 2_000,
    min_count: int = 10,
    absorbed_pct: int = 50,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `limit` phrases per `lang`: `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Texts are lower-cased (A-Z only) and split into segments at punctuation and line breaks. Phrases
    never cross segments. `a` is the phrase count, including overlapping occurrences, and must be at
    least `min_count`. `l` and `r` are the counts of the parts of its lowest-scoring split (the
    first on a tie). `score` is the exact quotient in millionths, rounded down. `n` is the total
    word count of the language.

    A bigram is dropped if a candidate trigram containing it has at least `absorbed_pct` percent of
    its count. Phrases are ranked by score, then count, both descending, then by byte order.

    A null text is treated as empty and a null language as "und". Duplicate rows are all counted and
    other columns are ignored. Empty input and languages without candidates produce no rows.
    """
    work_dir = fresh_path(docs.sparkSession, "collocations")
    frequent = written(
        count_unigrams_and_bigrams(docs, block_bytes).filter(col("count") >= min_count),
        f"{work_dir}/frequent",
    )
    word_totals = frequent.filter("phrase = ''").selectExpr("lang", "count AS n")
    can_broadcast = word_totals.count() <= MAX_BROADCAST_LANGUAGES

    def join_on_lang(rows: DataFrame, lang_stats: DataFrame) -> DataFrame:
        if can_broadcast:
            return rows.join(broadcast(lang_stats), "lang")
        return salted_join(rows, lang_stats, ["lang"])

    pairs = written(_score_bigrams(frequent), f"{work_dir}/pairs")
    frontier = pairs
    candidates = pairs.select(CANDIDATE_COLUMNS)
    trigrams = None
    for iteration in count(1):
        ranks = {"last_score": limit, "depth": limit * LOOKAHEAD**iteration}
        thresholds = written(
            _get_score_thresholds(candidates, join_on_lang, **ranks),
            f"{work_dir}/levels-{iteration}",
        )
        frontier = join_on_lang(frontier, thresholds)
        if frontier.filter("bound >= last_score").isEmpty():
            break
        to_expand = frontier.filter("bound >= depth")
        frontier = frontier.filter("bound < depth").select(pairs.columns)
        log.info("Expanding wave %d of the word pairs.", iteration)
        new_trigrams = extension_counts(docs, to_expand, block_bytes).filter(
            col("count") >= min_count
        )
        all_trigrams = (
            new_trigrams
            if trigrams is None
            else new_trigrams.union(trigrams).distinct()
        )
        trigrams = written(all_trigrams, f"{work_dir}/triples-{iteration}")
        candidates = written(
            _drop_absorbed_bigrams(pairs, trigrams, absorbed_pct),
            f"{work_dir}/standing-{iteration}",
        )

    top_candidates = (
        join_on_lang(candidates, thresholds)
        .filter("score >= last_score")
        .select(CANDIDATE_COLUMNS)
    )
    ranked = _with_cumulative_rank(
        top_candidates, [desc("score"), desc("a"), "phrase"], "1", join_on_lang
    )
    ranked = join_on_lang(ranked.filter(col("rank") <= limit), word_totals)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scaled_ratio(numerators: tuple[Sql, ...], denominators: tuple[Sql, ...]) -> Sql:
    """Build SQL for the ratio of two products of counts, multiplied by `SCALE` and rounded down.

    Decimal arithmetic keeps the products exact for up to 10^16 words.
    """
    dividend, divisor = (
        " * ".join(f"CAST({factor} AS DECIMAL(19, 0))" for factor in factors)
        for factors in ((str(SCALE), *numerators), denominators)
    )
    return f"({dividend}) DIV ({divisor})"


def _slice_phrase(num_words: int) -> Sql:
    """Build SQL for the first `num_words` words of `phrase`, or the last ones if negative."""
    return f"substring_index(phrase, ' ', {num_words})"


def _score_bigrams(frequent: DataFrame) -> DataFrame:
    """Score each candidate bigram and add the upper `bound` for phrases that start with it."""
    words = frequent.filter("NOT contains(phrase, ' ')")
    pairs = frequent.filter("contains(phrase, ' ')").withColumnRenamed("count", "a")
    for side, position in (("l", 1), ("r", -1)):
        counts = words.selectExpr("lang", "phrase AS word", f"count AS {side}")
        pairs = pairs.withColumn("word", expr(_slice_phrase(position)))
        pairs = salted_join(pairs, counts, ["lang", "word"])
    metrics = named_columns(
        score=_scaled_ratio(("a", "a"), ("l", "r")), bound=_scaled_ratio(("a",), ("l",))
    )
    return pairs.select("lang", "phrase", "a", "l", "r", *metrics)


def _drop_absorbed_bigrams(
    pairs: DataFrame, trigrams: DataFrame, absorbed_pct: int
) -> DataFrame:
    """Return the scored trigrams together with the bigrams that no trigram absorbs.

    Both bigrams in a trigram are at least as frequent as the trigram, so they are also candidates.
    """
    trigram_parts = f"stack(2, true, {_slice_phrase(2)}, false, {_slice_phrase(-2)}) AS (is_head, phrase)"
    trigram_parts = trigrams.selectExpr(
        "lang", "phrase AS triple", "count", trigram_parts
    )
    trigram_parts = salted_join(trigram_parts, pairs, ["lang", "phrase"])
    part_counts = {
        "first_word": value_if("l", "is_head"),
        "head": value_if("a", "is_head"),
        "tail": value_if("a", "NOT is_head"),
        "last_word": value_if("r", "NOT is_head"),
    }
    first_split, second_split = (
        f"struct({_scaled_ratio(('a', 'a'), parts)} AS score, {k} AS k, {parts[0]} l, {parts[1]} r)"
        for k, parts in enumerate([("first_word", "tail"), ("head", "last_word")])
    )
    scored = (
        trigram_parts.groupBy("lang", *named_columns(phrase="triple", a="count"))
        .agg(
            *named_columns(
                **{name: f"max({value})" for name, value in part_counts.items()}
            )
        )
        .selectExpr(
            "lang",
            "phrase",
            "a",
            f"inline(array(least({first_split}, {second_split})))",
        )
    )
    absorbed = trigram_parts.filter(f"100BD * count >= {absorbed_pct}BD * a").select(
        "lang", "phrase"
    )
    remaining_pairs = pairs.join(absorbed.distinct(), ["lang", "phrase"], "left_anti")
    return remaining_pairs.select(CANDIDATE_COLUMNS).union(
        scored.select(CANDIDATE_COLUMNS)
    )


def _get_score_thresholds(
    candidates: DataFrame, join_on_lang: LanguageJoin, **ranks: int
) -> DataFrame:
    """Return the score at each named rank per language, or 0 if there are too few candidates."""
    histogram = candidates.groupBy("lang", "score").count()
    thresholds = {
        name: f"max(IF(rank >= {rank}, score, 0))" for name, rank in ranks.items()
    }
    ranked = _with_cumulative_rank(histogram, [desc("score")], "count", join_on_lang)
    return ranked.groupBy("lang").agg(*named_columns(**thresholds))


def _with_cumulative_rank(
    rows: DataFrame, order_by: list, size: Sql, join_on_lang: LanguageJoin
) -> DataFrame:
    """Add `rank`, the running total of `size` per language.

    Uses distributed prefix sums to avoid shuffling a whole language into one partition.
    """
    prefix_sums = with_prefix_sums(rows, ["lang", *order_by], earlier=size)
    offsets = prefix_sums.groupBy("lang").agg(*named_columns(start="min(earlier)"))
    return join_on_lang(prefix_sums, offsets).select(
        "*", *named_columns(rank=f"earlier - start + {size}")
    )
