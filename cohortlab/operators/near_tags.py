"""Cases whose comments carry the study's tag with a typing error."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.operators.cohorts import exclude_match, tag_match


def nearest_stretch(text: Column, wanted: str, edits: int = 2) -> Column:
    """Fewest inserted, deleted or replaced characters that turn some stretch of ``text`` into ``wanted``; NULL above ``edits``.

    Of ``edits`` + 1 pieces of ``wanted`` an edited copy still has one whole.
    So only the surroundings of such pieces are compared, and the work grows
    with the length of the text however long it is.
    """
    size = len(wanted)
    cuts = [size * k // (edits + 1) for k in range(edits + 2)]
    padded = F.concat(F.lit("\n" * (size + edits)), text)  # every piece then has a full stretch before it
    near = [
        F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{a + edits}}}\Q{wanted[a:b]}\E.{{0,{size - b + edits}}}))"), F.lit(1))
        for a, b in zip(cuts, cuts[1:])
    ]

    def least(around: Column) -> Column:
        starts = F.sequence(F.lit(1), F.lit(2 * edits + 1))
        return F.array_min(F.transform(starts, lambda at: F.least(*(
            F.levenshtein(F.substring(around, at, F.lit(n)), F.lit(wanted)) for n in range(size - edits, size + edits + 1)
        ))))

    fewest = F.array_min(F.transform(F.array_distinct(F.concat(*near)), least))
    return F.when(fewest <= edits, fewest)


def mistyped_tag_cases(audit_log: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, edits: int = 2) -> DataFrame:
    """Cases without the tag that have a comment within ``edits`` typing errors of it.

    ``would_join`` is 1 where the tag alone keeps the case out of the test arm:
    it names a seller and has no row of the excluded origin.  As in the arm
    itself, one excluded row without a case id keeps all cases out.
    """
    comment = F.translate("comment_text", ascii_uppercase, ascii_lowercase)
    distance = nearest_stretch(comment, cfg.tag_pattern.strip("%").lower(), edits)
    rows = audit_log.where("case_id is not null").select(
        "case_id", "audit_id", "created_at", "target_token", tag_match(cfg).alias("tagged"), exclude_match(cfg).alias("excluded"), distance.alias("distance")
    )
    is_near = F.col("distance").isNotNull()
    cases = rows.groupBy("case_id").agg(
        F.min("distance").cast("int").alias("distance"),
        F.count_distinct(F.when(is_near, F.col("audit_id"))).alias("near_comments"),
        F.min(F.when(is_near, F.col("created_at"))).alias("first_near_at"),
        F.coalesce(F.bool_or("tagged"), F.lit(False)).alias("tagged"),
        (F.bool_or(F.col("target_token").isNotNull()) & ~F.coalesce(F.bool_or("excluded"), F.lit(False))).alias("eligible"),
    )
    null_excluded = audit_log.where(F.col("case_id").isNull() & exclude_match(cfg)).select(F.count("*")).scalar()
    missed = cases.where(~F.col("tagged") & is_near)
    return missed.select("case_id", "distance", "near_comments", "first_near_at", (F.col("eligible") & (null_excluded == 0)).cast("int").alias("would_join"))
