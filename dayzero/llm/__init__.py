"""Text corpus preparation for language-model training: filter, deduplicate, mix, tokenise, store."""
