"""High-water mark for incremental reads of order lines, which can arrive months after booking."""

import json
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from dayzero.functions.expressions import named_columns


@dataclass(frozen=True)
class LineMark:
    """High-water mark of the order line feed. An empty mark means no lines have been read.

    Attributes:
        synced_through: The latest `synced_at` seen. Lines with a later timestamp are new.
        undated: The number of lines with a null `synced_at` per booking day. New and old lines
            can't be distinguished, so all of them are treated as new when the day's count changes.
    """

    synced_through: datetime | None = None
    undated: dict[date, int] = field(default_factory=dict)

    @classmethod
    def of(cls, lines: DataFrame) -> "LineMark":
        """Compute the high-water mark of `lines`, scanning only `day` and `synced_at`."""
        stats = (
            lines.groupBy("day")
            .agg(
                *named_columns(
                    latest="max(synced_at)", undated="count_if(synced_at IS NULL)"
                )
            )
            .collect()
        )
        latest = max((row.latest for row in stats if row.latest), default=None)
        return cls(
            latest, {row.day: row.undated for row in stats if row.day and row.undated}
        )

    @classmethod
    def from_json(cls, text: str) -> "LineMark":
        """Deserialize a mark written by `to_json`."""
        payload = json.loads(text)
        latest = payload["synced_through"] and datetime.fromisoformat(
            payload["synced_through"]
        )
        return cls(
            latest,
            {date.fromisoformat(day): n for day, n in payload["undated"].items()},
        )

    def to_json(self) -> str:
        """Serialize the mark to JSON."""
        undated = {str(day): count for day, count in sorted(self.undated.items())}
        return json.dumps(
            {"synced_through": self.synced_through, "undated": undated}, default=str
        )

    def undated_changes(self, newer: "LineMark") -> list[date]:
        """Return the days in `newer` whose count of lines with a null `synced_at` has changed."""
        return sorted(
            day
            for day, count in newer.undated.items()
            if count != self.undated.get(day)
        )
