"""Operations for preparing language-model training text: scoring, filtering,
deduplication, decontamination, tokenising, archiving, sharding and main-text
extraction, each a function over whole DataFrames."""
