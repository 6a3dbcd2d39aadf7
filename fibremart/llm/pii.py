"""Find and mask personal data with SQL expressions only.

Regular expressions propose spans, checksums confirm them (Luhn for cards, mod-97 for bank
accounts), and words shortly before a span raise its score. The patterns start only where a match
can start and never give characters back, so their time grows with the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibremart.llm.tasks import free_name

#: Kinds in output order, each with its pattern, a cheap test that a text may hold one, its score without
#: context, and context words.
KINDS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, "mail|contact|courriel|correo"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "ip|address|host|server|adresse"),
    "card": (
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+",
        r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", 0.8, "card|visa|mastercard|carte|karte|tarjeta"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|llame"),
    "iban": (
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        r"[A-Z]{2}[0-9]{2}[ A-Z0-9]", 0.8, "iban|account|bank|konto|compte|cuenta"),
    "ssn": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]", 0.3, "ssn|social security"),
}
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5
#: Spans handled together. Arrays and texts are copied as they grow, so they grow within a block and blocks are joined once.
BLOCK = 256
#: The shortest match has five characters, so so many matches and the text between them cover a context.
_BACK = CONTEXT_CHARS // 5

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether an account number without blanks leaves 1 by the mod-97 rule."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def _blocks(values: Column) -> Column:
    """``values`` in arrays of up to ``BLOCK``, each with the values just before it.

    ``values`` is a column: an expression would be worked out anew for each block.
    """
    number = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    return F.transform(number, lambda k: F.struct(
        F.slice(values, k * BLOCK + 1, F.lit(BLOCK)).alias("own"),
        F.when(k > 0, F.slice(values, k * BLOCK + 1 - _BACK, F.lit(_BACK))).alias("before")))


def _with_ends(blocks: Column, end: str, add) -> Column:
    """Each of ``blocks`` with ``at``, the values of their field ``end`` gathered by ``add`` over all blocks before it."""
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("each"))
    each = F.aggregate(blocks, zero, lambda so_far, block: F.struct(
        add(so_far["at"], block[end]).alias("at"), F.concat(so_far["each"], F.array(so_far["at"])).alias("each")), lambda x: x["each"])
    return F.zip_with(blocks, each, lambda block, at: F.struct(block.alias("block"), at.alias("at")))


def _pairs(text: Column, matches: Column, pattern: str) -> Column:
    """Each match with the text between it and the match before."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    return F.when(F.size(matches) > 0, F.zip_with(between, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))))


def _located(pairs: Column) -> Column:
    """Blocks of matches, placed from the start of their block by what lies between them, with the characters before each."""
    context = F.lit(CONTEXT_CHARS)

    def locate(block: Column) -> Column:
        before = F.array_join(F.transform(block["before"], lambda p: F.concat(F.right(p["gap"], context), p["value"])), "")
        zero = F.struct(
            F.lit(0).cast("long").alias("end"), F.right(F.coalesce(before, F.lit("")), context).alias("tail"),
            F.array().cast("array<struct<start:bigint,end:bigint,value:string,context:string>>").alias("found"))

        def add(so_far: Column, pair: Column) -> Column:
            start = so_far["end"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            near = F.right(F.concat(so_far["tail"], pair["gap"]), context)
            found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), near.alias("context"))
            return F.struct(
                end.alias("end"), F.right(F.concat(near, pair["value"]), context).alias("tail"), F.concat(so_far["found"], F.array(found)).alias("found"))

        return F.aggregate(block["own"], zero, add)

    return F.when(pairs.isNotNull(), F.transform(_blocks(pairs), locate))


def find_personal_data(df: DataFrame, text: str = "text", into: str = "findings") -> DataFrame:
    """``df`` with a column ``into``: kind, start, end, value and score of every span, by kind and start.

    Offsets count code points and the end is exclusive. A NULL or empty text has no findings. Kinds
    in ``BASE_KINDS`` are always kept; the others need a score of ``LEAST_SCORE``. Input columns keep
    their values, but a column named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    matches, pairs, blocks = (free_name(df, name) for name in ("_matches", "_pairs", "_blocks"))
    matched = df.withColumn(matches, F.struct(*(
        F.when(F.contains(whole, F.lit(hint)) if len(hint) == 1 else whole.rlike(hint), F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))).alias(kind)
        for kind, (pattern, hint, _, _) in KINDS.items())))
    paired = matched.withColumn(pairs, F.struct(*(_pairs(whole, F.col(f"{matches}.{kind}"), KINDS[kind][0]).alias(kind) for kind in KINDS)))
    placed = paired.withColumn(blocks, F.struct(*(_located(F.col(f"{pairs}.{kind}")).alias(kind) for kind in KINDS)))

    def spans(kind: str) -> Column:
        _, _, score, words = KINDS[kind]

        def scored(span: Column, at: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"), (span["start"] + at).alias("start"), (span["end"] + at).alias("end"), span["value"].alias("value"),
                (F.lit(score) + F.when(F.lower(span["context"]).rlike(words), CONTEXT_SCORE).otherwise(0.0)).alias("score"))

        located = _with_ends(F.col(f"{blocks}.{kind}"), "end", lambda a, b: a + b)
        kept = F.flatten(F.transform(located, lambda b: F.transform(
            F.filter(b["block"]["found"], lambda s: _confirmed(kind, s["value"])), lambda s: scored(s, b["at"]))))
        if kind not in BASE_KINDS:
            kept = F.filter(kept, lambda s: s["score"] >= LEAST_SCORE)
        return F.coalesce(kept, F.array().cast(_SPANS))

    return placed.withColumn(into, F.concat(*map(spans, KINDS))).drop(matches, pairs, blocks)


def summarise_findings(found: DataFrame) -> DataFrame:
    """Per row of ``find_personal_data`` the counts, a digest of the base spans and all spans as text."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"),
        F.transform("findings", lambda s: s["score"]).alias("scores"),
    )


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with every found span of ``text`` replaced by its kind in angle brackets.

    Of overlapping spans the first (the longest, if several start together) is named; the others'
    remaining characters go too. Texts without findings, NULL ones too, stay as they are. All rows and columns stay.
    """
    findings, spans, blocks = (free_name(df, name) for name in ("_findings", "_spans", "_masked"))
    found = find_personal_data(df, text, findings)
    in_order = F.array_sort(F.transform(findings, lambda s: F.struct(s["start"], (-s["end"]).alias("back"), s["kind"])))
    own = F.transform(_blocks(F.col(spans)), lambda b: F.struct(b["own"], (-F.array_min(F.transform(b["own"], lambda s: s["back"]))).alias("end")))
    cut = found.withColumn(spans, in_order).withColumn(blocks, F.when(F.size(findings) > 0, own))

    def mask(block: Column) -> Column:
        low = block["at"]
        part = F.substring(F.col(text), (low + 1).cast("int"), F.greatest(block["block"]["end"] - low, F.lit(0)).cast("int"))
        zero = F.struct(low.alias("at"), F.lit("").alias("out"), part.alias("part"))

        def add(so_far: Column, s: Column) -> Column:
            gap = F.substring(so_far["part"], (so_far["at"] - low + 1).cast("int"), (s["start"] - so_far["at"]).cast("int"))
            out = F.when(s["start"] >= so_far["at"], F.concat(so_far["out"], gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise(so_far["out"])
            return F.struct(F.greatest(so_far["at"], -s["back"]).alias("at"), out.alias("out"), so_far["part"])

        return F.aggregate(block["block"]["own"], zero, add, lambda x: x["out"])

    end = F.array_max(F.transform(blocks, lambda b: b["end"]))
    rest = F.substring(F.col(text), (end + 1).cast("int"), F.length(text))
    masked = F.concat(F.array_join(F.transform(_with_ends(F.col(blocks), "end", F.greatest), mask), ""), rest)
    return cut.withColumn(text, F.coalesce(masked, text)).drop(findings, spans, blocks)
