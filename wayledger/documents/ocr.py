"""Reconstruct tables from the flat block lists in OCR responses.

Tables reference their cells by ID, and cells reference their words. IDs are scoped to a document,
and each document is one row, so they are resolved with a per-row hash index. This avoids joining
or shuffling the blocks, which are by far the largest data in the lake.

Tables are sparse: ``lines`` holds only rows that have a cell, so a misread index adds no overhead.
Blank rows and cells are generated only by the functions that return them, one output row at a time.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.functions.array_index import with_index
from wayledger.functions.arrays import bind, evaluate_once
from wayledger.functions.text import strip

type BlockFinder = Callable[[Column], Column]

# A Spark row must be under 2 GiB, and each array element takes a little over 8 bytes.
_MAX_ARRAY_LENGTH = 2**31 // 9
_SEQUENCE_CHUNK_SIZE = 1 << 16


def _get_child_ids(block: Column) -> Column:
    """Return the IDs in a block's CHILD relationships in order, or null if it has no relationships."""
    child_relationships = F.filter(
        block["relationships"], lambda rel: rel["type"] == "CHILD"
    )
    return F.flatten(F.array_compact(child_relationships["ids"]))


def _with_block_lookup(func: Callable[[BlockFinder], Column]) -> Column:
    """Index the row's ``blocks`` once and pass ``func`` a lookup for the last block with an ID."""
    blocks = F.col("blocks")
    return with_index(
        blocks["id"],
        lambda index: func(lambda block_id: F.get(blocks, index.last(block_id))),
    )


def _find_tables(find_block: BlockFinder) -> Column:
    """Return the number, dimensions and valid cells (in child order) of each table that has any."""

    def is_valid_cell(cell: Column) -> Column:
        return (
            (cell["block_type"] == "CELL")
            & (cell["row_index"] > 0)
            & (cell["column_index"] > 0)
        )

    def build_table(table: Column, index: Column) -> Column:
        return bind(
            F.filter(F.transform(_get_child_ids(table), find_block), is_valid_cell),
            lambda cells: F.struct(
                (index + 1).alias("table_no"),
                F.array_max(cells["row_index"]).alias("height"),
                F.array_max(cells["column_index"]).alias("width"),
                cells.alias("cells"),
            ),
        )

    tables = F.filter("blocks", lambda block: block["block_type"] == "TABLE")
    return F.filter(
        F.transform(tables, build_table), lambda table: table["height"].isNotNull()
    )


def _select_largest_table(tables: Column) -> Column:
    """Select the largest table by area, the first on ties. Smaller ones are frames and footers."""

    def with_sort_key(table: Column) -> Column:
        area = table["height"].cast("bigint") * table["width"]
        return F.struct(area, -table["table_no"], table.alias("table"))

    return F.array_max(F.transform(tables, with_sort_key))["table"]


def _extract_cell_text(find_block: BlockFinder, cell: Column) -> Column:
    """Concatenate a cell's words, rendering selected checkboxes as ``X``."""

    def render_block(block: Column) -> Column:
        block_type = block["block_type"]
        is_selected = (block_type == "SELECTION_ELEMENT") & (
            block["selection_status"] == "SELECTED"
        )
        return F.when(block_type == "WORD", block["text"]).when(is_selected, "X")

    return strip(
        F.concat_ws(
            " ",
            F.transform(F.transform(_get_child_ids(cell), find_block), render_block),
        )
    )


def _map_consecutive_groups(
    items: Column, *fields: str, each: Callable[[Column], Column]
) -> Column:
    """Apply ``each`` to every group of consecutive items with equal values in ``fields``."""

    def split_groups(items: Column) -> Column:
        def get_end_offset(item: Column, index: Column) -> Column:
            matches_next = [
                item[field].eqNullSafe(F.get(items, index + 1)[field])
                for field in fields
            ]
            return F.when(~reduce(and_, matches_next), index + 1)

        def slice_group(end_offsets: Column, group_index: Column) -> Column:
            start = F.zeroifnull(F.get(end_offsets, group_index - 1))
            return F.slice(items, start + 1, end_offsets[group_index] - start)

        return bind(
            F.array_compact(F.transform(items, get_end_offset)),
            lambda end_offsets: F.transform(
                end_offsets, lambda _, i: slice_group(end_offsets, i)
            ),
        )

    return F.transform(bind(items, split_groups), each)


def _extract_table_lines(find_block: BlockFinder, table: Column) -> Column:
    """Return the rows that have cells, in order: 0-based ``row_no``, 1-based ``columns``, ``texts``.

    If several cells share a position, the last is kept; ``candidates`` holds their count.
    """

    def build_cell(cell: Column, order: Column) -> Column:
        indexes = (cell[name].alias(name) for name in ("row_index", "column_index"))
        return F.struct(
            *indexes,
            order.alias("order"),
            _extract_cell_text(find_block, cell).alias("text"),
        )

    def deduplicate_cells(candidates: Column) -> Column:
        return F.element_at(candidates, -1).withField("candidates", F.size(candidates))

    def build_line(row_cells: Column) -> Column:
        return F.struct(
            (row_cells[0]["row_index"] - 1).alias("row_no"),
            row_cells["column_index"].alias("columns"),
            row_cells["text"].alias("texts"),
            row_cells["candidates"].alias("candidates"),
        )

    cells = F.sort_array(F.transform(table["cells"], build_cell))
    unique_cells = _map_consecutive_groups(
        cells, "row_index", "column_index", each=deduplicate_cells
    )
    return _map_consecutive_groups(unique_cells, "row_index", each=build_line)


def sheets(documents: DataFrame) -> DataFrame:
    """Extract each document's largest table as ``width`` and ``lines``, both null if it has none."""

    def build_sheet(find_block: BlockFinder) -> Column:
        return bind(
            _select_largest_table(_find_tables(find_block)),
            lambda t: F.struct(
                t["width"].alias("width"),
                _extract_table_lines(find_block, t).alias("lines"),
            ),
        )

    return documents.select(
        "run_id", evaluate_once(_with_block_lookup(build_sheet)).alias("sheet")
    ).select("run_id", "sheet.*")


def with_header(extracted_sheets: DataFrame) -> DataFrame:
    """Move the first row from ``lines`` into ``header`` and ``header_columns``."""
    return extracted_sheets.withColumns(
        {
            "header": F.expr("if(lines[0].row_no = 0, lines[0].texts, array())"),
            "header_columns": F.expr(
                "if(lines[0].row_no = 0, lines[0].columns, array())"
            ),
            "lines": F.expr("filter(lines, line -> line.row_no > 0)"),
        }
    )


def align_cells_to_header(line: Column) -> Column:
    """Return a line's cell values in ``header_columns`` order, followed by any without a header."""
    header_columns = F.col("header_columns")
    columns = line["columns"]

    def get_cell_text(column: Column) -> Column:
        index = F.array_position(columns, column).cast("int") - 1
        return F.coalesce(F.get(line["texts"], index), F.lit(""))

    aligned_cells = F.transform(F.array_union(header_columns, columns), get_cell_text)
    return F.when(columns == header_columns, line["texts"]).otherwise(aligned_cells)


def _explode_range(df: DataFrame, output_col: str, start: str, end: str) -> DataFrame:
    """Explode the inclusive range ``start`` to ``end`` in chunks, to avoid one huge array."""
    chunk_end = f"least(_chunk + {_SEQUENCE_CHUNK_SIZE - 1}, {end})"
    return (
        df.selectExpr(
            "*", f"explode(sequence({start}, {end}, {_SEQUENCE_CHUNK_SIZE}L)) AS _chunk"
        )
        .selectExpr(
            *df.columns, f"explode(sequence(_chunk, {chunk_end})) AS {output_col}"
        )
        .withColumn(output_col, F.col(output_col).cast("int"))
    )


def _fill_missing_lines(tables: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per table and ``row_no``, filling each missing row with one empty cell."""
    lagged_lines_expr = "transform(lines, (line, at) -> struct(line, get(lines, at - 1).row_no AS above))"
    sparse_lines = tables.selectExpr(*key_cols, "width", f"inline({lagged_lines_expr})")
    defaults = {"columns": "1", "texts": "''", "candidates": "0"}
    return _explode_range(
        sparse_lines, "row_no", "coalesce(above + 1, 0)", "line.row_no"
    ).selectExpr(
        *key_cols,
        "width",
        "row_no",
        *[
            f"if(row_no = line.row_no, line.{name}, array({value})) AS {name}"
            for name, value in defaults.items()
        ],
    )


def explode_sheet_lines(extracted_sheets: DataFrame) -> DataFrame:
    """Explode sheets into one row per line, filling any gaps. The header is line 0.

    ``cells`` is null if the sheet's width exceeds the maximum array length.
    """
    padding_expr = "array_repeat('', number - coalesce(get(columns, at - 1), 0) - 1)"
    left_padded_expr = f"flatten(transform(columns, (number, at) -> array_append({padding_expr}, texts[at])))"
    cells_expr = (
        f"{left_padded_expr} || array_repeat('', width - element_at(columns, -1))"
    )
    return _fill_missing_lines(extracted_sheets, "run_id").selectExpr(
        "run_id",
        "row_no",
        f"if(width <= {_MAX_ARRAY_LENGTH}, {cells_expr}, NULL) AS cells",
    )


def table_cells(documents: DataFrame) -> DataFrame:
    """Return one row per grid position of every table, with its text and candidate cell count."""

    def build_table(find_block: BlockFinder, table: Column) -> Column:
        metadata_cols = (table[name].alias(name) for name in ("table_no", "width"))
        return F.struct(
            *metadata_cols, _extract_table_lines(find_block, table).alias("lines")
        )

    tables = _with_block_lookup(
        lambda lookup: F.transform(
            _find_tables(lookup), lambda t: build_table(lookup, t)
        )
    )
    # Each cell's range covers the blanks before it; a row's last cell also covers trailing blanks.
    column_ranges = _fill_missing_lines(
        documents.select("run_id", F.inline(tables)), "run_id", "table_no"
    ).selectExpr(
        "run_id",
        "table_no",
        "row_no + 1 AS row_index",
        "inline(transform(columns, (number, at) -> struct(number, texts[at] AS text,"
        " candidates[at] AS candidates, coalesce(get(columns, at - 1), 0) + 1 AS first,"
        " if(at = size(columns) - 1, width, number) AS last)))",
    )
    return _explode_range(column_ranges, "column_index", "first", "last").selectExpr(
        "run_id",
        "table_no",
        "row_index",
        "column_index",
        "if(column_index = number, text, '') AS text",
        "if(column_index = number, candidates, 0) AS candidates",
    )


def summarize_responses(documents: DataFrame) -> DataFrame:
    """Return each document's page and block counts and the dimensions of its selected table."""

    def count_blocks(block_type: str) -> Column:
        matching_blocks = F.filter(
            "blocks", lambda block: block["block_type"] == block_type
        )
        return F.coalesce(F.array_size(matching_blocks), F.lit(0))

    return documents.select(
        "run_id",
        "document_key",
        F.expr("coalesce(page_count, 0) AS page_count"),
        F.expr("coalesce(array_size(blocks), 0) AS block_count"),
        count_blocks("WORD").alias("word_count"),
        count_blocks("TABLE").alias("table_count"),
        _with_block_lookup(
            lambda lookup: _select_largest_table(_find_tables(lookup))
        ).alias("chosen"),
    ).selectExpr(
        "* EXCEPT (chosen)",
        "chosen.table_no AS chosen_table",
        "chosen.height - 1 AS body_rows",
        "chosen.width AS column_count",
        "chosen IS NOT NULL AS usable",
    )


def dangling_references(documents: DataFrame) -> DataFrame:
    """Find child IDs with no matching block in their document, which cause silent loss of text."""

    def find_dangling(
        find_block: BlockFinder, block: Column, block_index: Column
    ) -> Column:
        def report_if_missing(child_id: Column, child_index: Column) -> Column:
            reference = F.struct(
                (block_index + 1).alias("block_no"),
                (child_index + 1).alias("child_no"),
                block["block_type"].alias("block_type"),
                child_id.alias("missing_id"),
            )
            return F.when(find_block(child_id).isNull(), reference)

        return F.array_compact(F.transform(_get_child_ids(block), report_if_missing))

    refs_per_block = _with_block_lookup(
        lambda lookup: F.transform("blocks", lambda b, i: find_dangling(lookup, b, i))
    )
    return documents.select(
        "run_id", F.inline(F.flatten(F.array_compact(refs_per_block)))
    )
