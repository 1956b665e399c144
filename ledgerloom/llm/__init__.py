"""Operators for preparing training corpora: quality rules, deduplication,
decontamination, packing, sharding, scoring and scanning of documents."""
