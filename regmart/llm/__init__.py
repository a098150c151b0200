"""Operations for preparing language-model training data: extraction, filtering, deduplication, scoring, mixing and sharding."""
