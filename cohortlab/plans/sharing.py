"""A copy of the study's inputs that can be given to others: no real tokens, no free text, the same effects."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.operators.cohorts import exclude_match, tag_match
from cohortlab.sources.tables import INPUT_SCHEMAS, StudyInputs, table_path

TOKENS = ("user_token", "target_token", "unit_token", "ssp_token")


def write_shareable_copy(inputs: StudyInputs, folder: str, cfg: StudyConfig = DEFAULT_CONFIG) -> None:
    """Writes every row of the seven tables to ``folder`` with invented tokens and without comments.

    A token becomes a digest keyed by a random secret, so equal tokens stay
    equal in all tables without a table of pairs that would have to be joined
    and kept.  The secret is drawn anew for each copy and stored nowhere, but
    Spark's event log may show it as part of a plan: keep that log to
    yourself.  Of comments and origins only what decides about the test arm
    stays; NULL stays NULL.  Digests have no repeats that the default codec
    could shorten; zstd also packs their few different characters.
    """
    secret = F.lit(secrets.token_hex(32))

    def invented(token: str) -> Column:
        return F.left(F.sha2(F.concat(secret, F.col(token)), 256), F.lit(32))

    plain = {
        "comment_text": F.when(tag_match(cfg), cfg.tag_pattern.strip("%")),
        "from_value": F.when(exclude_match(cfg), cfg.exclude_pattern.strip("%")),
        **{token: invented(token) for token in TOKENS},
    }
    for name in INPUT_SCHEMAS:
        rows = inputs.table(name)
        rows.select(*(plain.get(c, F.col(c)).alias(c) for c in rows.columns)).write.option("compression", "zstd").parquet(table_path(folder, name))
