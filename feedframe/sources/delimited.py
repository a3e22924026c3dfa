"""Delimited text (RFC 4180) read from a table of physical lines.

Delivered CSV files arrive as rows ``(file_name, line_no, line)``. Each file has
its own separator and its own header line, so one ``spark.read.csv`` over all
of them would match columns by position and mix them up. Instead the records
are rebuilt and split by Spark itself:

1. A quote opens a quoted cell only at the start of a cell; elsewhere (``5" disc``)
   it is text. So each line decides whether its end lies inside a quoted cell,
   given whether its start does. Lines combine in order: one that ends the same
   way from both starts sets the state, one that swaps them flips it. A record
   starts on a non-blank line that begins outside; its number is the count of
   record starts up to its line.
2. These are running values over a file in line order. Files are cut into
   chunks of ``chunk_lines`` lines and each chunk is worked through once, for
   both possible starts. For files longer than one chunk, the small table of
   per-chunk results is combined in order and joined back. So no task ever holds
   a whole file, however large one sender's file is.
3. The lines of a record lie in one chunk and are joined there; what runs on
   into later chunks comes with the per-chunk table.
4. Cells are cut with one regular expression per separator and unquoted. The
   header travels from line 1 with the records of its file.

A carriage return at the end of a line belongs to the line end. Blank lines
outside quotes are no records. An empty unquoted cell is NULL, a quoted empty
cell is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.operators.spread import spread_by

# Lines per chunk of a file for the running values: large enough that the
# per-chunk table stays small, small enough that a chunk fits one task.
CHUNK_LINES = 1 << 20

# Regular expressions over a record or line; ``@`` stands for the separator. All parts are
# possessive, so long cells never make them backtrack.
_QUOTED = r'"(?:[^"]++|"")*+'
_TAIL = r"[^\Q@\E]*+"
_CELL = rf'\G\Q@\E(?:{_QUOTED}(?:"{_TAIL}|\z)|{_TAIL})'
_LEFT_OPEN = rf'(?:(?:{_QUOTED}"{_TAIL}|(?!"){_TAIL})\Q@\E)*+{_QUOTED}\z'
_OPEN_FROM_OUTSIDE = rf"\A{_LEFT_OPEN}"
_OPEN_FROM_INSIDE = rf'\A(?:[^"]++|"")*+(?:\z|"{_TAIL}\Q@\E{_LEFT_OPEN})'

_CHUNK = "PARTITION BY file_name, _chunk"
_FILE = "PARTITION BY file_name"
_UP_TO_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _with_separator(pattern: str, sep: str) -> str:
    """SQL text of a regular expression for the separator in column ``sep``."""
    return "concat(" + f", {sep}, ".join(f"r'{part}'" for part in pattern.split("@")) + ")"


def _with_states(rows: DataFrame, ordered: str) -> DataFrame:
    """Whether each row begins inside a quoted cell, if its window begins outside (``_in0``) or inside (``_in1``).

    ``_end0`` and ``_end1`` say the same of the row's end, if the row itself begins outside or inside.
    """
    flip = "CASE WHEN _end0 = 1 AND _end1 = 0 THEN 1 ELSE 0 END"
    rows = rows.selectExpr("*", f"sum({flip}) OVER ({ordered} {_UP_TO_HERE}) AS _flips")
    rows = rows.selectExpr(
        "*",
        f"_flips - {flip} AS _earlier",
        f"last_value(CASE WHEN _end0 = _end1 THEN _end0 + _flips END, true) OVER ({ordered} {_BEFORE_HERE}) AS _set",
    )
    return rows.selectExpr(
        "*", "(coalesce(_set, 0) + _earlier) % 2 AS _in0", "(coalesce(_set, 1) + _earlier) % 2 AS _in1"
    ).drop("_flips", "_earlier", "_set")


def _counted(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Lines with their chunk, their states and the record starts so far.

    ``_c0`` / ``_c1`` count the record starts within the chunk up to the line,
    if the chunk begins outside or inside quotes. Blank lines and line 1 (the
    header) start no record.
    """
    opens = "CASE WHEN instr(line, char(34)) = 0 THEN {} ELSE CAST(regexp_instr(line, {}) > 0 AS INT) END"
    lines = lines.selectExpr(
        "*",
        opens.format(0, _with_separator(_OPEN_FROM_OUTSIDE, "sep")) + " AS _end0",
        opens.format(1, _with_separator(_OPEN_FROM_INSIDE, "sep")) + " AS _end1",
        f"floor((line_no - 1) / {int(chunk_lines)}) AS _chunk",
        "line_no > 1 AND line != '' AS _cand",
    )
    lines = spread_by(lines, "file_name", "_chunk")
    ordered = f"{_CHUNK} ORDER BY line_no"
    return _with_states(lines, ordered).selectExpr(
        "*",
        f"count_if(_cand AND _in0 = 0) OVER ({ordered} {_UP_TO_HERE}) AS _c0",
        f"count_if(_cand AND _in1 = 0) OVER ({ordered} {_UP_TO_HERE}) AS _c1",
    )


def _joined(condition: str, order: str, text: str, over: str = "") -> str:
    """SQL text of an aggregate: the texts of the rows that meet a condition, in order, one to a line."""
    found = f"collect_list(CASE WHEN {condition} THEN struct({order} AS i, {text} AS t) END) {over}"
    return f"array_join(transform(sort_array({found}), p -> p.t), char(10))"


def _chunk_offsets(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Per chunk of a long file: its first state, the records before and up to its end, and what its last record lacks.

    Only files longer than one chunk need this. They are found by their lines
    beyond the first chunk, which stored tables look up in their statistics, and
    only their lines are counted per chunk; the result has one row per chunk.
    The names of these files are broadcast, at most one for each full chunk of
    lines, so without such files no line is read or shuffled here. Lines that
    hold the length of their file as ``n_lines`` need no such look-up.
    """
    if "n_lines" in lines.columns:
        lines = lines.where(f"n_lines > {int(chunk_lines)}").drop("n_lines")
    else:
        long_files = lines.where(f"line_no > {int(chunk_lines)}").select("file_name").distinct()
        lines = lines.join(F.broadcast(long_files), "file_name", "left_semi")
    counted = _counted(lines, chunk_lines)
    chunks = counted.groupBy("file_name", "_chunk").agg(
        F.expr("max_by(CASE WHEN _in0 = 0 THEN _end0 ELSE _end1 END, line_no)").alias("_end0"),
        F.expr("max_by(CASE WHEN _in1 = 0 THEN _end0 ELSE _end1 END, line_no)").alias("_end1"),
        F.expr("count_if(_cand AND _in0 = 0)").alias("_n0"),
        F.expr("count_if(_cand AND _in1 = 0)").alias("_n1"),
        F.expr("first(header, true)").alias("_header"),
        F.expr(_joined("_in1 = 1 AND _c1 = 0", "line_no", "line")).alias("_lead"),
    )
    ordered = f"{_FILE} ORDER BY _chunk"
    chunks = _with_states(chunks, ordered).selectExpr("*", "CASE WHEN _in0 = 0 THEN _n0 ELSE _n1 END AS _n")
    chunks = chunks.selectExpr(
        "file_name",
        "_chunk",
        "_lead",
        "_in0 AS _pin",
        f"sum(_n) OVER ({ordered} {_UP_TO_HERE}) AS _through",
        f"sum(_n) OVER ({ordered} {_UP_TO_HERE}) - _n AS _before",
        f"first_value(_header, true) OVER ({ordered} {_UP_TO_HERE}) AS _header",
    )
    rests = chunks.where("_pin = 1").groupBy("file_name", "_before").agg(
        F.expr("min(_chunk) - 1").alias("_chunk"), F.expr(_joined("true", "_chunk", "_lead")).alias("_rest")
    )
    return chunks.drop("_lead").join(rests.drop("_before"), ["file_name", "_chunk"], "left")


def assemble_records(lines: DataFrame, *, default_sep: str = ",", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Join physical lines into records.

    ``lines`` has ``file_name``, ``line_no``, ``line`` and optionally ``sep``,
    the file's separator, and ``n_lines``, its number of lines; line 1 of each
    file is its header and yields no record. Returns ``file_name``, ``record_no`` (1-based among the file's
    records), ``text`` (the record's lines joined by ``\\n``), ``sep`` and
    ``header``: the names in line 1, NULL for a file without that line.
    """
    sep = F.coalesce("sep", F.lit(default_sep)) if "sep" in lines.columns else F.lit(default_sep)
    length = [c for c in lines.columns if c == "n_lines"]
    lines = lines.select("file_name", "line_no", F.expr(_CLEAN_LINE).alias("line"), sep.alias("sep"), *length)
    lines = lines.withColumn("header", F.when(F.col("line_no") == 1, split_cells("line", "sep")))
    # A left join can only build on the small offsets side: Spark broadcasts it
    # when its measured size allows, and otherwise joins on (file, chunk), the
    # partitioning the lines already have from their running values.
    placed = _counted(lines.drop("n_lines"), chunk_lines).join(_chunk_offsets(lines, chunk_lines), ["file_name", "_chunk"], "left")
    placed = placed.selectExpr(
        "file_name",
        "_chunk",
        "line_no",
        "line",
        "sep",
        f"coalesce(first_value(header, true) OVER ({_CHUNK} ORDER BY line_no {_UP_TO_HERE}), _header) AS header",
        "_cand",
        "CASE WHEN _pin = 1 THEN _in1 ELSE _in0 END = 1 AS _inside",
        "CASE WHEN _pin = 1 THEN _c1 ELSE _c0 END AS _c",
        "coalesce(_before, 0) AS _before",
        "_through",
        "_rest",
    )
    # Lines before the chunk's first record belong to the header or to a record of an earlier chunk.
    placed = placed.where("_c > 0 AND (_inside OR _cand)").selectExpr("*", "_before + _c AS record_no")
    record = f"OVER ({_CHUNK}, record_no)"
    more = _joined("_inside", "line_no", "line", record)
    records = placed.selectExpr("*", f"{more} AS _more", f"count_if(_inside) {record} AS _n_more")
    return records.where("NOT _inside").selectExpr(
        "file_name",
        "record_no",
        """concat(line, CASE WHEN _n_more > 0 THEN char(10) || _more ELSE '' END,
                  CASE WHEN _rest IS NOT NULL AND record_no = _through THEN char(10) || _rest ELSE '' END) AS text""",
        "sep",
        "header",
    )


# A physical line without its trailing carriage return and, in line 1, a leading byte-order mark.
_CLEAN_LINE = r"regexp_replace(line, CASE WHEN line_no = 1 THEN r'^\x{FEFF}|\r\z' ELSE r'\r\z' END, '')"


def header_lines(lines: DataFrame) -> DataFrame:
    """Line 1 of each file, without a leading byte-order mark or trailing carriage return."""
    return lines.where("line_no = 1").select("file_name", F.expr(_CLEAN_LINE).alias("header_text"))


_SPLIT_CELLS = r"""
CASE WHEN instr({text}, '"') = 0
     THEN transform(split({text}, concat(r'\Q', {sep}, r'\E'), -1), c -> nullif(c, ''))
     ELSE transform(
            transform(regexp_extract_all(concat({sep}, {text}), {pattern}, 0), m -> substr(m, length({sep}) + 1)),
            c -> CASE WHEN startswith(c, '"')
                      THEN concat(replace(regexp_extract(c, r'\A"((?:[^"]++|"")*+)', 1), '""', '"'),
                                  regexp_replace(c, r'\A"(?:[^"]++|"")*+"?', ''))
                      ELSE nullif(c, '') END)
END
"""


def split_cells(text: str, sep: str) -> Column:
    """Cut one record into its cells (ARRAY<STRING>) at a one-character separator.

    ``text`` and ``sep`` name the record and separator columns. Quoted cells
    may hold the separator, doubled quotes and line breaks; they are unquoted,
    and text after the closing quote is added as it is. A quote left open runs
    to the end of the record, and a quote inside an unquoted cell is text. An empty unquoted cell is
    NULL. Records without any quote are cut by a plain split, the common case;
    the others by one regular expression whose parts are all possessive, so
    long cells never make it backtrack.
    """
    return F.expr(_SPLIT_CELLS.format(text=text, sep=sep, pattern=_with_separator(_CELL, sep)))


def read_delimited_lines(
    lines: DataFrame,
    separators: DataFrame | None = None,
    *,
    default_sep: str = ",",
    chunk_lines: int = CHUNK_LINES,
    locate: tuple[str, ...] = (),
) -> DataFrame:
    """Records of delimited files given as a line table, with their headers.

    ``separators`` maps ``file_name`` to ``sep``; a missing or NULL separator
    means ``default_sep``. Returns ``file_name``, ``record_no``, ``cells``
    (ARRAY<STRING>), ``names`` (the header's column names as written),
    ``sep``, and for each name in ``locate`` a column ``<name>_index``: the
    1-based position of that column in the file's header ignoring case, 0
    when absent. Records of a file without line 1 have no names.
    """
    lines = lines.select("file_name", "line_no", "line", *(c for c in lines.columns if c == "n_lines"))
    if separators is not None:
        lines = lines.join(separators.select("file_name", "sep"), "file_name", "left")
    records = assemble_records(lines, default_sep=default_sep, chunk_lines=chunk_lines)
    records = records.withColumn("names", F.expr("transform(coalesce(header, array()), x -> coalesce(x, ''))"))
    return records.select(
        "file_name",
        "record_no",
        split_cells("text", "sep").alias("cells"),
        "names",
        "sep",
        *[column_index("names", name).alias(f"{name}_index") for name in locate],
    )


def column_index(names: str, name: str) -> Column:
    """1-based position of the first name in column ``names`` equal to ``name`` ignoring case, else 0."""
    return F.expr(f"array_position(transform({names}, x -> lower(x)), '{name.lower()}')")


def cell_at(cells: str, index: str) -> Column:
    """The cell of column ``cells`` at the 1-based position in column ``index``; NULL if 0 or past the end."""
    return F.expr(f"CASE WHEN {index} > 0 THEN try_element_at({cells}, CAST({index} AS INT)) END")


def header_split(lines: DataFrame, separators: DataFrame | None = None, *, default_sep: str = ",") -> DataFrame:
    """Per file: ``file_name``, ``sep`` and ``names``, the header cut at its separator."""
    headers = header_lines(lines)
    if separators is not None:
        headers = headers.join(separators.select("file_name", "sep"), "file_name", "left")
    else:
        headers = headers.withColumn("sep", F.lit(None).cast("string"))
    headers = headers.select("file_name", "header_text", F.coalesce("sep", F.lit(default_sep)).alias("sep"))
    return headers.select("file_name", "sep", split_cells("header_text", "sep").alias("names"))
