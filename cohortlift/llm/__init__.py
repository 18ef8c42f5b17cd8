"""Operations that turn crawled text into training data: deduplication, filtering, extraction, mixing and sharding."""
