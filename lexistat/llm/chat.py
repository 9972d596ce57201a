r"""Convert records of chats to canonical turns, and format them for training.

Records arrive as JSON in several layouts (a prompt and its response, an
instruction, a list of messages, one turn).  The names of the nested fields that
a record holds are hashed, and the fingerprint selects a declared mapping.  Fields
that no layout knows do not count, and a field that holds null still does.

Formatted chats mark each turn as ``<|role|>``, line feed, text, ``</s>``, line feed.
Control strings inside roles and texts get a backslash after their first
character (``<\/s>``), one more than they had; reading a chat back takes it out
again.  So a text can never end its turn, and every text comes back exactly.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexistat.llm.text import let

# What follows the first character of a control string: turn marks, and those that common chat templates use.
CONTROL = r"([<\[|])(\\*)%s(?=/?s>|/?INST\]|</?SYS>>|\||>)"
END = "</s>\n"

RECORD = """
    turn BIGINT, role STRING, text STRING, prompt STRING, response STRING, completion STRING,
    system STRING, instruction STRING, input STRING, output STRING,
    messages ARRAY<STRUCT<role: STRING, content: STRING>>,
    conversations ARRAY<STRUCT<from: STRING, value: STRING>>
"""
# Each layout: its fields, those it may leave out, and its turns as SQL over a parsed record ``r``.
LAYOUTS = {
    "turn": (["turn", "role", "text"], ["turn"], "array(struct(r.role AS role, r.text AS text))"),
    "messages": (["messages[].role", "messages[].content"], [], "transform(r.messages, m -> struct(m.role AS role, m.content AS text))"),
    "conversations": (
        ["conversations[].from", "conversations[].value"], [],
        """transform(r.conversations, m -> struct(
            CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    ),
    "response": (
        ["system", "prompt", "response"], ["system"],
        """filter(array(struct('system' AS role, r.system AS text), struct('user' AS role, r.prompt AS text),
            struct('assistant' AS role, r.response AS text)), t -> t.role != 'system' OR t.text IS NOT NULL)""",
    ),
    "completion": (
        ["prompt", "completion"], [],
        "array(struct('user' AS role, r.prompt AS text), struct('assistant' AS role, r.completion AS text))",
    ),
    "instruction": (
        ["instruction", "input", "output"], ["input"],
        """array(struct('user' AS role, concat_ws('\n\n', r.instruction, nullif(r.input, '')) AS text),
            struct('assistant' AS role, r.output AS text))""",
    ),
}


def _fingerprints() -> dict[str, str]:
    """Fingerprint of every set of fields that a layout allows, with the layout's name."""
    found = {}
    for name, (fields, optional, _) in LAYOUTS.items():
        for n in range(len(optional) + 1):
            for missing in combinations(optional, n):
                kept = sorted(set(fields) - set(missing))
                found[hashlib.sha256(",".join(kept).encode()).hexdigest()] = name
    return found


def _after(prefix: Column) -> Callable[[Column], Column]:
    return lambda name: F.concat(prefix, name)


def fingerprint(record: Column) -> Column:
    """Hash of the known nested field names of a JSON record, whatever their order."""
    known = sorted({field for fields, _, _ in LAYOUTS.values() for field in fields})
    names = [F.json_object_keys(record)]
    for group in sorted({field.split("[]")[0] for field in known if "[]" in field}):
        inner, prefix = F.json_object_keys(F.get_json_object(record, f"$.{group}[0]")), F.lit(f"{group}[].")
        names.append(F.transform(inner, _after(prefix)))
    none = F.array().cast("array<string>")
    present = F.array_intersect(F.flatten(F.array(*(F.coalesce(n, none) for n in names))), F.array(*map(F.lit, known)))
    return F.sha2(F.concat_ws(",", F.sort_array(present)), 256)


def canonical_turns(records: DataFrame, id_col: str, record: str = "record", order: str | None = None) -> DataFrame:
    """``id, layout, at, part, role, text``: the turns of JSON records.

    ``at`` is the column ``order`` (or null), ``part`` the place within the record.
    Null roles and texts become empty.  A record in no known layout gives one row
    with null ``layout``, ``role`` and ``text``.
    """
    layout = F.lit(None).cast("string")
    for digest, name in _fingerprints().items():
        layout = F.when(F.col("_f") == digest, name).otherwise(layout)
    turns = "CASE layout " + " ".join(f"WHEN '{name}' THEN {sql}" for name, (_, _, sql) in LAYOUTS.items()) + " END"
    at = F.col(order) if order else F.lit(None)
    marked = records.select(F.col(id_col).alias("_id"), at.cast("long").alias("at"), F.col(record).alias("_record"),
                            fingerprint(F.col(record)).alias("_f"))
    parsed = marked.select("_id", "at", layout.alias("layout"), F.from_json("_record", RECORD, {"maxStringLen": str(2**31 - 1)}).alias("r"))
    return _turns(parsed, turns, id_col)


def _turns(parsed: DataFrame, turns: str, id_col: str) -> DataFrame:
    rows = parsed.select("_id", "layout", "at", F.posexplode_outer(F.expr(turns)).alias("part", "t"))
    blank = lambda c: F.when(F.col("layout").isNotNull(), F.coalesce(F.col(c), F.lit("")))
    return rows.select(F.col("_id").alias(id_col), "layout", "at", "part", blank("t.role").alias("role"), blank("t.text").alias("text"))


def table_turns(rows: DataFrame, id_col: str, order: str | None = None) -> DataFrame:
    """The turns of a table whose columns are the fields of a layout, as :func:`canonical_turns` returns them.

    The names of the columns select the mapping; columns that no layout knows do not count.
    """
    known = {field for fields, _, _ in LAYOUTS.values() for field in fields}
    present = sorted(known & set(rows.columns))
    layout = _fingerprints().get(hashlib.sha256(",".join(present).encode()).hexdigest())
    if layout is None:
        raise ValueError(f"no layout has the columns {', '.join(present) or 'of this table'}")
    fields, _, turns = LAYOUTS[layout]
    record = F.struct(*(F.col(f) if f in present else F.lit(None).cast("string").alias(f) for f in fields))
    at = F.col(order) if order else F.lit(None)
    return _turns(rows.select(F.col(id_col).alias("_id"), at.cast("long").alias("at"), F.lit(layout).alias("layout"), record.alias("r")), turns, id_col)


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back exactly."""
    return F.regexp_replace(text, CONTROL % "", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL % r"\\", "$1$2")


def format_chats(turns: DataFrame, id_col: str, learn: str = "assistant") -> DataFrame:
    """``id, formatted, loss_mask``: one row per chat, its turns ordered by ``at, part, role, text``.

    ``loss_mask`` lists the spans a model should learn (the texts of the role
    ``learn``): number of the turn, ``start`` in the chat, ``offset`` in the turn and ``length``,
    in code points.  Rows of unknown layout are left out.
    """
    known = turns.where(F.col("role").isNotNull())
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n"))
    pieces = known.select(id_col, "at", "part", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    ordered = Window.partitionBy(id_col).orderBy("at", "part", "role", "text")
    before = F.coalesce(F.sum(size).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pieces.select(
        id_col,
        F.struct(
            (F.row_number().over(ordered) - 1).alias("turn"),
            (before + F.length("head")).alias("start"),
            F.length("head").alias("offset"),
            F.length("body").alias("length"),
            (F.col("role") == learn).alias("learned"),
            F.concat("head", "body", F.lit(END)).alias("piece"),
        ).alias("p"),
    )
    chats = placed.groupBy(id_col).agg(F.sort_array(F.collect_list("p")).alias("p"))
    spans = F.transform(F.filter("p", lambda p: p.learned), lambda p: F.struct(p.turn, p.start, p.offset, p.length))
    return chats.select(id_col, F.array_join("p.piece", "").alias("formatted"), spans.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role, text``) of a formatted chat."""
    pieces = F.split(formatted, END)

    def turn(piece: Column) -> Column:
        bar = F.call_function("locate", F.lit("|>\n"), piece, F.lit(3))
        return F.struct(
            unescape(F.substr(piece, F.lit(3), bar - 3)).alias("role"), unescape(F.substr(piece, bar + 3)).alias("text")
        )

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """The unescaped text under the loss mask, spans joined without anything between."""

    def spans(pieces: Column) -> Column:
        return F.transform(loss_mask, lambda m: unescape(F.substr(F.get(pieces, m.turn), m.offset + 1, m.length)))

    return F.array_join(let(F.split(formatted, END), spans), "")
