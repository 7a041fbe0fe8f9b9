"""Operations for preparing text corpora: filtering, deduplication, scoring,
mixing and sharding of a `documents` table. Nothing else in the library
imports this subpackage."""
