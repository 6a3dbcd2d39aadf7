"""Bring chat records of different layouts into one form and write them with a reversible template.

Records are JSON objects. The nested field paths of a record, hashed, pick the mapping that turns it
into turns of (role, text). The template puts marks around turns; the same strings inside a text
are broken up by a backslash, and backslashes are doubled, so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts by name: example records with the same field paths, and the turns as SQL over the parsed record ``_record``.
LAYOUTS = {
    "messages": (
        ['{"messages": [{"role": "", "content": ""}]}', '{"messages": []}'],
        "transform(variant_get(_record, '$.messages', 'array<struct<role:string,content:string>>'),"
        " m -> named_struct('role', m.role, 'text', m.content))"),
    "conversations": (
        ['{"conversations": [{"from": "", "value": ""}]}', '{"conversations": []}'],
        "transform(variant_get(_record, '$.conversations', 'array<struct<from:string,value:string>>'), m -> named_struct("
        "'role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    "prompt": (
        ['{"prompt": "", "response": ""}'],
        "array(named_struct('role', 'user', 'text', variant_get(_record, '$.prompt', 'string')),"
        " named_struct('role', 'assistant', 'text', variant_get(_record, '$.response', 'string')))"),
    "instruction": (
        ['{"instruction": "", "output": ""}', '{"instruction": "", "input": "", "output": ""}'],
        "array(named_struct('role', 'user', 'text', concat_ws('\n\n', variant_get(_record, '$.instruction', 'string'),"
        " nullif(variant_get(_record, '$.input', 'string'), ''))),"
        " named_struct('role', 'assistant', 'text', variant_get(_record, '$.output', 'string')))"),
}

OPEN, BODY, CLOSE = "<s>", "[INST]", "</s>"
_MARKS = r"([<\[])(?=/?s>|/?INST\])"


def schema_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a parsed record, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(?:\([0-9,]*\))?|(?<=ARRAY<)[A-Z]+(?=>)", ""))


def canonical_turns(df: DataFrame, record: str) -> DataFrame:
    """``df`` with schema_fingerprint, layout and turns (array of role and text) of the JSON text in ``record``.

    A NULL text counts as empty. Records that are no JSON, or whose field paths have no mapping, keep their row
    with a NULL layout and NULL turns, so their fingerprints show which mappings are missing.
    """
    parsed = df.withColumn("_record", F.try_parse_json(record))
    parsed = parsed.withColumn("schema_fingerprint", schema_fingerprint(F.col("_record")))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for name, (examples, mapping) in LAYOUTS.items():
        fits = F.lit(False)
        for example in examples:
            fits |= F.col("schema_fingerprint") == schema_fingerprint(F.parse_json(F.lit(example)))
        layout, turns = F.when(fits, name).otherwise(layout), F.when(fits, F.expr(mapping)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.withColumn("layout", layout).withColumn("turns", filled).drop("_record")


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _MARKS, r"$1\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(df: DataFrame) -> DataFrame:
    """``df`` (with ``turns``) plus ``formatted`` and ``loss_spans``, the places of the assistants' texts in it.

    Each turn is written as its role and text between the marks ``OPEN``, ``BODY`` and ``CLOSE``. Spans have a start
    and an exclusive end in code points. No turns give an empty text, NULL turns give NULL.
    """
    roles = F.transform("turns", lambda t: F.concat(F.lit(OPEN), _escape(t["role"]), F.lit(BODY)))
    texts = F.transform("turns", lambda t: _escape(t["text"]))
    spans = "array<struct<start:bigint,end:bigint>>"
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        learned = turn["head"] == F.lit(f"{OPEN}assistant{BODY}")
        return F.struct(
            (end + len(CLOSE)).alias("at"), F.when(learned, F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans")
        )

    written = df.withColumn("_turns", F.zip_with(roles, texts, lambda h, b: F.struct(h.alias("head"), b.alias("body"))))
    return written.withColumns({
        "formatted": F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), ""),
        "loss_spans": F.aggregate("_turns", zero, add, lambda x: x["spans"]),
    }).drop("_turns")


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) that a formatted text was written from."""
    parts = F.filter(F.split(formatted, CLOSE, -1), lambda part: part != "")

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, F.lit(len(OPEN) + 1), F.length(part)), r"\[INST\]", 2)
        return F.struct(_unescape(halves[0]).alias("role"), _unescape(halves[1]).alias("text"))

    return F.transform(parts, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that counts for the loss, as it was before it was formatted."""
    def text(span: Column) -> Column:
        return _unescape(F.substring(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))

    return F.array_join(F.transform(loss_spans, text), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Per record (conv_id and JSON ``record``) what can be read back from its formatted text.

    n_turns and turns_sha256 cover all turns (role, line feed, text, line feed), loss_chars and
    loss_sha256 the text under the loss mask, formatted_chars the whole text.
    """
    written = format_turns(canonical_turns(records, "record")).withColumns({
        "_read": read_turns(F.col("formatted")), "_loss": read_loss_text(F.col("formatted"), F.col("loss_spans")),
    })
    lines = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return written.select(
        "conv_id", F.size("_read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout",
    )
