"""Publication pages: the links they carry, and which of them point at data files.

Sources are found by reading the pages that list them.  The job extracts
every anchor of every stored page and flags links to data files (CSV,
spreadsheets, zip archives), the first step of choosing which files to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.files import ANCHOR_PATTERN
from panelkit.sources.files import page_links as extract_links
from panelkit.sources.page_tables import read_page_tables
from panelkit.sources.tables import read_table

# File endings of downloadable data files.
DATA_FILE_PATTERN = r"(?i)\.(csv|xls|xlsx|xlsm|xlsb|zip)(\?.*)?$"


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor of the stored pages with its page URL, text and a data-file flag."""
    pages = read_table(spark, tables_dir, "pages")
    links = extract_links(pages.select("page_id", "html"))
    return (links.join(pages.select("page_id", "url"), "page_id")
            .select("page_id", "url", "position", "href", "text",
                    F.col("href").rlike(DATA_FILE_PATTERN).alias("is_data_file")))


def page_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot of the tables in the stored pages that list area codes."""
    return read_page_tables(read_table(spark, tables_dir, "code_pages"))


_SQL_ANCHOR = ANCHOR_PATTERN.replace("'", "''")

PAGE_LINKS_SQL = f"""
WITH a AS (SELECT page_id, url,
                  regexp_extract_all(html, '{_SQL_ANCHOR}', 1) AS hrefs,
                  regexp_extract_all(html, '{_SQL_ANCHOR}', 2) AS texts
           FROM pages),
e AS (SELECT page_id, url, unnest(range(len(hrefs))) AS position, hrefs, texts FROM a)
SELECT page_id, url, CAST(position AS INTEGER) AS position, hrefs[position + 1] AS href,
       trim(regexp_replace(regexp_replace(texts[position + 1], '<[^>]*>', ' ', 'g'), '\\s+', ' ', 'g')) AS text,
       regexp_matches(hrefs[position + 1], '{DATA_FILE_PATTERN}') AS is_data_file
FROM e
"""
