"""Queries matching the delivery manifest against the received export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import files
from tablesync.plans import sql_fragments as q
from tablesync.sources.tables import read_dataset_table


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files whose content repeats an earlier delivered file, with that original."""
    return files.redelivered_files(
        read_dataset_table(spark, folder, "export_lines"), read_dataset_table(spark, folder, "export_files")
    )


REPEATED_CONTENT_SQL = """
WITH content AS (
  SELECT l.path, list(l.value ORDER BY l.line_no) AS body, count(*) AS lines, any_value(f.delivered_at) AS delivered_at
  FROM export_lines l JOIN export_files f ON f.path = l.path
  GROUP BY l.path
), originals AS (
  SELECT body, first(path ORDER BY delivered_at, path) AS original_path FROM content GROUP BY body
)
SELECT c.path, o.original_path, c.lines
FROM content c JOIN originals o ON o.body = c.body
WHERE c.path <> o.original_path
"""


def out_of_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that arrived after a same-source file describing a later business day."""
    return files.out_of_order_files(read_dataset_table(spark, folder, "export_files"))


LATE_FILES_SQL = """
WITH x AS (
  SELECT f.path, f.source, f.export_date, f.delivered_at,
    (SELECT max(g.export_date) FROM export_files g
     WHERE g.source = f.source AND g.delivered_at < f.delivered_at) AS newer_export_date
  FROM export_files f
)
SELECT * FROM x WHERE newer_export_date > export_date
"""


def missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Announced files without lines, and received files never announced."""
    return files.missing_files(
        read_dataset_table(spark, folder, "export_lines"), read_dataset_table(spark, folder, "export_files")
    )


UNMATCHED_FILES_SQL = """
SELECT path, 'no_lines' AS status FROM (SELECT path FROM export_files EXCEPT SELECT path FROM export_lines)
UNION ALL
SELECT path, 'no_manifest' AS status FROM (SELECT path FROM export_lines EXCEPT SELECT path FROM export_files)
"""


def file_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: what a lenient load takes and loses, joined to the manifest."""
    return files.file_ingest_report(
        read_dataset_table(spark, folder, "export_lines"), read_dataset_table(spark, folder, "export_files")
    )


FILE_LOAD_SUMMARY_SQL = f"""
WITH lined AS (
  SELECT path, value,
    starts_with(value, 'id,') AS is_header,
    len(string_split(value, ',')) = 6 AND NOT starts_with(value, 'id,') AS kept,
    string_split(value, ',') AS parts
  FROM export_lines
), per_path AS (
  SELECT path,
    count(*) AS lines,
    count(*) FILTER (WHERE is_header) AS header_lines,
    count(*) FILTER (WHERE NOT is_header AND {q.trim('value')} = '') AS blank_lines,
    count(*) FILTER (WHERE NOT is_header AND {q.trim('value')} <> '' AND NOT kept) AS field_count_lines,
    count(*) FILTER (WHERE kept) AS accepted,
    count(*) FILTER (WHERE kept AND {q.lenient_int(q.field(0))} IS NULL) AS null_id,
    count(*) FILTER (WHERE kept AND ({q.lenient_int(q.field(0))} IS NULL OR {q.lenient_int(q.field(2))} IS NULL
                                     OR {q.lenient_int(q.field(5))} IS NULL)) AS partial
  FROM lined GROUP BY path
)
SELECT coalesce(p.path, f.path) AS path, f.source, f.export_date, f.delivered_at,
  coalesce(p.lines, 0) AS lines, coalesce(p.header_lines, 0) AS header_lines,
  coalesce(p.blank_lines, 0) AS blank_lines, coalesce(p.field_count_lines, 0) AS field_count_lines,
  coalesce(p.accepted, 0) AS accepted, coalesce(p.null_id, 0) AS null_id, coalesce(p.partial, 0) AS partial
FROM per_path p FULL JOIN export_files f ON f.path = p.path
"""
