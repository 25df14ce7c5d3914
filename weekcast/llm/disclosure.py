"""Personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  They
are the protected entities.  Removing them isn't enough where other words keep
company with one of them alone, as a name does with its owner's address.  How much a
term reveals is measured on the corpus: the pointwise mutual information of term and
entity, as a share of all the information the entity holds.  From ``GENERALISE`` on a
term is replaced by its kind, from ``REMOVE`` on it is removed, wherever it occurs.

Entities, terms and pairs are all counted in whole documents.  Copies and most near
copies share one count, so they prove nothing.  A term that meets an entity in a single
document proves nothing either.  Everything is built from DataFrame functions.

Null and empty texts hold nothing.  Positions are code points, ends exclusive.  Rows
are searched one by one; repeated rows get the same spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import free_prefix
from weekcast.operators.sizing import broadcast_if_small
from weekcast.session import shared_root

# Possessive loops and the look-behinds keep the search linear in long runs.
_NAME = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain before it is worth a search.
_HINTS = {
    "email": lambda text: text.contains("@"),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
    "phone": lambda text: text.contains("+"),
}

WORD = r"[\p{L}\p{N}]++"
ORIGINS = ("x", "y", "z")
PRIOR = 0.5  # documents at the base rate that temper what a term's own documents show
GENERALISE = 0.8
REMOVE = 0.95
SPAN = "array<struct<kind: string, start: int, end: int, value: string>>"


def find_spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (kind, start, end, value)."""
    # Each match with the length of the gap before it; the gap after the last one has no match.
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, F.lit(pattern), -1),
                       lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.when(match["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    return F.aggregate(found, start, add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the end, every second digit counts double, less 9 from 10 on."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), worth)
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
    "card": lambda value: F.when(F.length(_digits(value)).between(13, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def personal_spans(text: Column) -> Column:
    """All valid entities of a text, by kind and then by start."""
    def spans(kind: str) -> Column:
        valid = F.filter(find_spans(text, PATTERNS[kind], kind), lambda s: _VALID[kind](s["value"]))
        return F.when(_HINTS[kind](text), valid).otherwise(F.array().cast(SPAN))

    return F.concat(*map(spans, PATTERNS))


def _origins(text: Column) -> Column:
    """The least value of three hashes over all runs of three words: each is the same for copies, and for near copies as likely as they are alike."""
    none = F.lit(None).cast("string")
    start = F.struct(*(F.lit(2**63 - 1).alias(o) for o in ORIGINS), none.alias("a"), none.alias("b"))
    return F.aggregate(F.split(text, r"\s+"), start, lambda s, word: F.struct(
        *(F.least(s[o], F.xxhash64(F.lit(o), s["a"], s["b"], word)).alias(o) for o in ORIGINS), s["b"].alias("a"), word.alias("b")))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of the spans, so that all other positions stay."""
    def blank(state: Column, span: Column) -> Column:
        begin = F.greatest(state["at"], span["start"])
        end = F.greatest(state["at"], span["end"])
        out = F.concat(state["out"], F.substring(text, state["at"] + 1, begin - state["at"]), F.repeat(F.lit(" "), end - begin))
        return F.struct(end.alias("at"), out.alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, blank, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def disclosing_terms(marked: DataFrame) -> DataFrame | None:
    """(term, disclosure) of the terms that reveal an entity, or None; ``marked`` has the whole corpus as (text, spans)."""
    marked = marked.withColumn("origin", _origins(F.col("text"))).select("text", "spans", *(
        F.xxhash64(*(F.col("origin")[other] for other in ORIGINS if other != o)).alias(o) for o in ORIGINS))  # two of three must agree
    entity = F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity")
    origins = marked.select(*ORIGINS).checkpoint()
    copies = {o: broadcast_if_small(origins.groupBy(o).agg(F.count("*").alias(o + "_n")).where(F.col(o + "_n") > 1).checkpoint()) for o in ORIGINS}

    def weighted(df: DataFrame) -> DataFrame:
        """Documents that are copies of each other share a weight of about 1."""
        for o in ORIGINS:
            df = df.join(copies[o], o, "left")
        return df.withColumn("weight", 1 / F.greatest(F.lit(1), *(o + "_n" for o in ORIGINS)))

    def total(name: str) -> Column:
        return F.floor(F.sum("weight") + 1e-6).alias(name)

    n = weighted(origins).agg(F.coalesce(total("n"), F.lit(0))).first()[0]
    # One document's worth of evidence is left out below, so only what goes beyond it can reveal anything.
    entities = weighted(marked.where(F.size("spans") > 0).select(*ORIGINS, entity)).groupBy("entity").agg(total("entity_n")).where(
        (F.col("entity_n") > 1) & (F.col("entity_n") < n)).checkpoint()
    if entities.isEmpty():
        return None
    texts = weighted(marked).select(
        "weight", "spans", F.array_distinct(F.transform(_words(_blanked(F.col("text"), F.col("spans"))), F.lower)).alias("terms"))
    terms = texts.select("weight", F.explode("terms").alias("term")).groupBy("term").agg(total("term_n")).where("term_n > 1")
    held = texts.where(F.size("spans") > 0).select("weight", "terms", entity)
    pairs = held.join(broadcast_if_small(entities), "entity").select("entity", "entity_n", "weight", F.explode("terms").alias("term")).groupBy(
        "entity", "entity_n", "term").agg(total("both_n")).where("both_n > 1")
    # Of the term's other documents, the share that has the entity too.
    share = (F.col("both_n") - 1 + PRIOR * F.col("entity_n") / n) / (F.greatest("term_n", "both_n") - 1 + PRIOR)
    disclosure = F.log2(share * n / F.col("entity_n")) / F.log2(n / F.col("entity_n"))
    return pairs.join(terms, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= GENERALISE).checkpoint()


def find_personal_data(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``personal`` and ``revealing``, two arrays of spans, each name led by ``prefix``.

    ``personal`` holds the entities; ``revealing`` holds every occurrence of the terms that
    the corpus shows to disclose one, with kind ``term`` or, where they are to be removed,
    ``secret``.
    """
    shared_root(docs.sparkSession)
    tmp = free_prefix(docs)
    names = [prefix + "personal", prefix + "revealing"]
    kept = [c for c in docs.columns if c.lower() not in {n.lower() for n in names}]
    value = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(value)
    marked = docs.select(value.alias("text")).withColumn("spans", personal_spans(F.col("text")))
    found = disclosing_terms(marked)
    out = docs.withColumn(names[0], personal_spans(value))
    if found is None:
        return out.select(*kept, names[0], F.array().cast(SPAN).alias(names[1]))
    words = marked.select(F.xxhash64("text").alias(tmp + "key"), F.explode(_words(_blanked(F.col("text"), F.col("spans")))).alias("word"))
    hits = words.withColumn("term", F.lower("word")).join(broadcast_if_small(found), "term").groupBy(tmp + "key").agg(
        F.array_join(F.sort_array(F.collect_set("word")), "|").alias(tmp + "words"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE, F.col("word"))).alias(tmp + "secret"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.col(tmp + "words"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = F.transform(find_spans(_blanked(value, F.col(names[0])), pattern, "term"), lambda s: F.struct(
        F.when(F.array_contains(tmp + "secret", s["value"]), "secret").otherwise("term").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value")))
    return out.withColumn(tmp + "text_key", key).join(hits, F.col(tmp + "text_key") == F.col(tmp + "key"), "left").select(
        *kept, names[0], F.when(F.col(tmp + "words").isNotNull(), terms).otherwise(F.array().cast(SPAN)).alias(names[1]))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with entities and revealing terms replaced by their kind, or removed; columns and rows stay."""
    prefix = free_prefix(docs)
    found = find_personal_data(docs, text, prefix)
    spans = F.array_sort(F.transform(F.concat(prefix + "personal", prefix + "revealing"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    column = F.col(text)

    def replace(state: Column, span: Column) -> Column:
        """Copy the text up to the span and put the kind in its place; a span that overlaps the last one only extends it."""
        inside = span["start"] < state["at"]
        gap = F.substring(column, state["at"] + 1, span["start"] - state["at"])
        mark = F.when(span["kind"] == "secret", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["out"]).otherwise(F.concat(state["out"], gap, mark)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, replace, lambda s: F.concat(s["out"], F.substring(column, s["at"] + 1, F.length(column))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(column)).select(*docs.columns)
