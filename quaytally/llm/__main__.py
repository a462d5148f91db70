"""Run a corpus job on a directory of input tables and write its result.

python -m quaytally.llm group_near_duplicates DATA_DIR OUTPUT_DIR
"""

from quaytally.__main__ import main
from quaytally.llm import (
    alignment,
    collocations,
    minhash,
    mixing,
    near_duplicates,
    packing,
    quality_ranking,
    quality_rules,
    search,
    sharding,
    token_files,
    toxicity,
    web_archive,
)

JOB_MODULES = [
    quality_rules,
    quality_ranking,
    toxicity,
    near_duplicates,
    minhash,
    mixing,
    packing,
    sharding,
    token_files,
    web_archive,
    search,
    alignment,
    collocations,
]

if __name__ == "__main__":
    main(modules=JOB_MODULES)
