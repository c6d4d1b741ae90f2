"""Lookup lists for customer records from scraped name lines and the postal-code list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.codes import zero_pad
from cartwheel.functions.text import after_last_digit, after_last_dot, strip_marks
from cartwheel.schemas import EXCLUDED_STATES
from cartwheel.sources.versioned import VersionedTable

LOOKUP = T.StructType(
    [
        T.StructField("list", T.StringType()),
        T.StructField("source_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def clean_dotted_list(lines: DataFrame, name: str = "first_name") -> DataFrame:
    """Values from ``<rank>. <name>`` lines: lines with a digit, marks and spaces removed, text after the last dot."""
    return lines.where(F.col("line").rlike("[0-9]")).select(
        F.lit(name).alias("list"), F.col("line_no").alias("source_no"),
        after_last_dot(strip_marks(F.col("line"))).alias("value"),
    )


def clean_ranked_list(lines: DataFrame, name: str = "last_name") -> DataFrame:
    """Values from ``<rank> <name>,,`` lines: marks, spaces and ',,' removed, lines with a digit, text after the last digit."""
    cleaned = F.regexp_replace(strip_marks(F.col("line")), ",,", "")
    return (
        lines.select("line_no", cleaned.alias("c"))
        .where(F.col("c").rlike("[0-9]"))
        .select(F.lit(name).alias("list"), F.col("line_no").alias("source_no"), after_last_digit(F.col("c")).alias("value"))
    )


def exclude_regions(postal_codes: DataFrame, states: list[str] = EXCLUDED_STATES) -> DataFrame:
    """Postal codes outside the listed states; a null state is kept."""
    return postal_codes.where(~F.coalesce(F.col("state_name").isin(states), F.lit(False)))


def zip_list(postal_codes: DataFrame, name: str = "zip") -> DataFrame:
    return exclude_regions(postal_codes).select(
        F.lit(name).alias("list"), F.col("zip").cast("long").alias("source_no"), zero_pad(F.col("zip"), 5).alias("value")
    )


def reference_lists(first_lines: DataFrame, last_lines: DataFrame, postal_codes: DataFrame) -> dict[str, DataFrame]:
    return {
        "first_name": clean_dotted_list(first_lines),
        "last_name": clean_ranked_list(last_lines),
        "zip": zip_list(postal_codes),
    }


def import_reference_lists(first_lines: DataFrame, last_lines: DataFrame, postal_codes: DataFrame, out_dir: str) -> DataFrame:
    """Write one lookup table per list under ``out_dir`` (a new version each time); returns all entries."""
    spark = first_lines.sparkSession
    parts = []
    for name, df in reference_lists(first_lines, last_lines, postal_codes).items():
        table = VersionedTable(spark, f"{out_dir.rstrip('/')}/{name}", LOOKUP)
        table.write(df)
        parts.append(table.read())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB dialect). The strings are the byte-order mark, the
# misread no-break space (A with circumflex, then NBSP) and the no-break space.
REFERENCE_LISTS_SQL = """
WITH f AS (
  SELECT line_no, replace(replace(replace(replace(line, chr(65279), ''), chr(194) || chr(160), ''), chr(160), ''), ' ', '') AS c
  FROM first_name_lines WHERE regexp_matches(line, '[0-9]')
), l AS (
  SELECT line_no, replace(replace(replace(replace(replace(line, chr(65279), ''), chr(194) || chr(160), ''), chr(160), ''), ' ', ''), ',,', '') AS c
  FROM last_name_lines
)
SELECT 'first_name' AS list, line_no AS source_no,
       CASE WHEN position('.' IN c) > 0 THEN regexp_extract(c, '\\.([^.]*)$', 1) ELSE c END AS value FROM f
UNION ALL
SELECT 'last_name', line_no, regexp_extract(c, '[0-9]([^0-9]*)$', 1) FROM l WHERE regexp_matches(c, '[0-9]')
UNION ALL
SELECT 'zip', CAST(zip AS BIGINT),
       CASE WHEN length(CAST(zip AS VARCHAR)) < 5 THEN lpad(CAST(zip AS VARCHAR), 5, '0') ELSE CAST(zip AS VARCHAR) END
FROM postal_codes WHERE NOT coalesce(state_name IN ('Puerto Rico', 'Virgin Islands'), false)
"""
