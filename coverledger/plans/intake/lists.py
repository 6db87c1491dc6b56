"""Readers for staff lists and rate cards, delivered as workbooks with headers in the first row.

A *book* is one staff list or rate card. It has several candidate locations, each of which may split it across files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.functions.columns import first_match
from coverledger.functions.dates import parse_iso_date
from coverledger.functions.numbers import parse_decimal, parse_integer
from coverledger.functions.text import strip_whitespace
from coverledger.operators import running
from coverledger.operators.joins import skew_join
from coverledger.plans.intake.deliveries import FILE_KEY, Delivery, write_file_audit
from coverledger.sources import workbooks
from coverledger.sources.storage import materialize, write_quality_issues

# Exceeds the maximum row count of a tab, so row numbers cannot collide across files.
_ROWS_PER_FILE = 10_000_000

# Staff list headers, spelled exactly as in the source workbook.
STAFF_HEADINGS = {
    "agent_code": "Code",
    "agent_name": "Họ tên",
    "phone": "Điện thoại",
    "title": "Chức danh",
    "status": "Status",
    "channel_raw": "Channal",
    "team_code": "Code UM",
    "sm_name": "QUẢN LÝ CẤP 1 (BDM)",
    "sd_name": "QUẢN LÝ CẤP 2 (BDD)",
    "sd_code": "Column1",
    "referrer_phone": "Người giới thiệu",
    "hire_date": "Thời gian bắt đầu",
    "title_date": "Ngày hiệu lực chức danh",
    "dob": "Ngày Sinh",
}

# Rate card headers. Each channel has its own contest column.
RATE_HEADINGS = {
    "provider": "provider",
    "product": "product",
    "valid_from": "Effective_Date",
    "valid_to": "Valid_to",
    "bonus_rate": "rate_bonus",
    "sm_or_rate": "RMM_OR",
    "sd_or_rate": "RMD_OR",
    "sm_io_rate": "RMM_IO",
    "sd_io_rate": "RMD_IO",
    "contest": "sp_contest_{channel}",
}


def read_sheet_table(
    files: DataFrame,
    tab: str,
    headers: Mapping[str, str],
    root: str,
    optional: Collection[str] = (),
) -> Delivery:
    """Read the mapped columns of ``tab`` as raw strings, with each row's ``book_id``, ``path`` and ``row_idx``.

    A file is valid if the tab is fully readable and has every header that is not ``optional``. For duplicate
    headers, the leftmost is used. Each book is loaded entirely from the first priority at which all its files are
    valid. Rows with all mapped columns empty are dropped. An audit of used and failed files is written under ``root``.
    """
    grid = materialize(workbooks.read_grids(files.select(*FILE_KEY, "content"), [tab]))
    required_headers = F.lit(
        [header for name, header in headers.items() if name not in optional]
    )
    failure_reason = first_match(
        [
            (
                F.col("status") == workbooks.BAD_FILE,
                workbooks.classify_file_error("size"),
            ),
            (F.col("status") == workbooks.BAD_TAB, workbooks.BAD_TAB),
            (F.isnull("status"), "missing_tab"),
            (
                F.size("missing") > 0,
                F.concat(F.lit("missing_headings: "), F.array_join("missing", ", ")),
            ),
        ]
    )
    header_row = F.expr(
        "coalesce(max(cells) FILTER (WHERE row_idx = 0), array()) AS header"
    )
    validation_results = materialize(
        files.select(*FILE_KEY, F.length("content").alias("size"))
        .join(
            grid.groupBy(*FILE_KEY).agg(F.max("status").alias("status"), header_row),
            FILE_KEY,
            "left",
        )
        .withColumn("missing", F.array_except(required_headers, "header"))
        .select(
            *FILE_KEY,
            failure_reason.alias("problem"),
            _header_positions(headers).alias("positions"),
        )
    )
    books = materialize(
        validation_results.filter("book_id IS NOT NULL")
        .groupBy("book_id", "priority")
        .agg(F.expr("count(problem) = 0 AS works"))
        .groupBy("book_id")
        .agg(
            F.expr("min(priority) FILTER (WHERE works) AS taken"),
            F.expr("min(priority) AS first_priority"),
            F.expr("count(*) AS places_tried"),
        )
    )
    attempted_files = skew_join(validation_results, books, "book_id").filter(
        "taken IS NULL OR priority <= taken"
    )
    used_files = attempted_files.filter("priority = taken")
    write_file_audit(
        validation_results,
        attempted_files,
        used_files,
        books.filter("taken IS NULL").select("book_id", "places_tried"),
        root,
    )

    field_exprs = [
        f"get(cells, positions[{index}]) AS `{name}`"
        for index, name in enumerate(headers)
    ]
    has_values = "exists(positions, place -> get(cells, place) IS NOT NULL)"
    data_rows = skew_join(grid.filter("row_idx > 0"), used_files, FILE_KEY).filter(
        has_values
    )
    records = data_rows.selectExpr("book_id", "path", "row_idx", *field_exprs)
    return Delivery(
        records,
        used_files,
        books.withColumnRenamed("taken", "priority"),
        validation_results,
    )


def read_staff_lists(files: DataFrame, root: str, settings: Settings) -> Delivery:
    """Read the staff lists as strings to preserve leading zeros in phone numbers and codes."""
    return read_sheet_table(
        files, settings.staff_tab, STAFF_HEADINGS, root, optional=("title_date", "dob")
    )


def read_rate_cards(files: DataFrame, root: str, settings: Settings) -> Delivery:
    """Read the rate cards and parse their dates and rates.

    An unparseable cell becomes null, so the affected sales earn nothing. Such cells are therefore flagged in the
    row's ``bad_fields`` and written with their raw text to ``quarantine`` under ``root``.
    """
    headers = {
        name: header.format(channel=settings.channel.lower())
        for name, header in RATE_HEADINGS.items()
    }
    delivery = read_sheet_table(files, settings.rates_tab, headers, root)
    schema = schemas.RATE_CARD
    parse_exprs = {
        **{
            name: parse_iso_date(name)
            for name in schemas.columns_of_type(schema, "date")
        },
        **{
            name: parse_decimal(name, schema[name])
            for name in schemas.columns_of_type(schema, "decimal")
        },
        "contest": parse_integer("contest"),
    }
    trimmed_rates = delivery.rows.withColumns(
        {
            "raw": F.struct(*parse_exprs),
            **{name: strip_whitespace(name) for name in parse_exprs},
        }
    )
    parsed_rates = materialize(trimmed_rates.withColumns(parse_exprs))
    unparsed_entries = ", ".join(
        f"'{name}', if({name} IS NULL, raw.{name}, NULL)"
        for name in sorted(parse_exprs)
    )
    validated_rates = parsed_rates.withColumn(
        "bad",
        F.map_filter(
            F.expr(f"map({unparsed_entries})"),
            lambda _, text: strip_whitespace(text) != "",
        ),
    )

    invalid_cells = validated_rates.select(
        "book_id", "path", "row_idx", F.explode("bad").alias("field", "raw")
    )
    write_quality_issues(invalid_cells, f"{root}/quarantine", "rate cells to correct")
    bad_fields = F.array_join(F.map_keys("bad"), ",").alias("bad_fields")
    return delivery._replace(
        rows=validated_rates.select(*delivery.rows.columns, bad_fields)
    )


def with_row_number(delivery: Delivery, output_col: str) -> DataFrame:
    """Return the delivery's rows with a unique row number, ordered by path and row index."""
    numbered_files = running.with_bucketed_row_number(
        running.bucket_by_range(delivery.files.select("path"), ["path"]),
        output_col,
        ["path"],
    )
    rows = skew_join(delivery.rows, numbered_files.select("path", output_col), "path")
    return rows.withColumn(
        output_col, (F.col(output_col) - 1) * _ROWS_PER_FILE + F.col("row_idx")
    )


def _header_positions(headers: Mapping[str, str]) -> Column:
    """Return the zero-based index of each header's first occurrence in the ``header`` column, or -1 if absent."""
    return F.array(
        *(
            (F.array_position("header", header) - 1).cast("int")
            for header in headers.values()
        )
    )
