"""Find personal data and the words near it that give it away, with built-in functions only.

Personal data follows patterns. A word close to it is as telling as it is rare
elsewhere: with counts over the whole corpus, the pointwise mutual information
of the word and the protected value, as a share of the information in the value
itself, says how far the word alone identifies it. Words above a threshold are
reported too, and :func:`sanitise` generalises or removes all that was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import saved, texts

#: Possessive quantifiers and the looks behind only save time: they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"
TERM = r"(?<![\p{L}\p{N}])\p{L}{4,}(?![\p{L}\p{N}])"
#: What a text that begins within a word has of it.
REST = r"^[\p{L}\p{N}]*+"
#: Characters on either side of a value in which words count as near.
NEAR = 40
#: Share of a value's information that a word may give away.
DISCLOSED = 0.7
#: So many documents with the word, in which the value is as likely as anywhere, are added to those counted: a few documents prove little in a small corpus.
SMOOTHING = 2


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(BYTE_PARTS),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def located(matches: Column, between: Column, kind: str, keep) -> Column:
    """Spans (kind, start, end, value) of the matches for which ``keep`` holds; ``between`` is the text split at them."""
    # The text behind the last match comes without one.
    sizes = F.zip_with(matches, between, lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"), m.alias("value"), (m.isNotNull() & keep(m)).alias("keep")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + x["size"]).alias("end"), x["value"].alias("value"))
        return F.struct((start + x["size"]).alias("at"), F.when(x["keep"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def _terms(text: Column, keep) -> Column:
    """Spans of the words for which ``keep`` holds."""
    return located(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.split(text, TERM, -1), "term", keep)


def _apart(a: Column, b: Column) -> Column:
    return (a["end"] <= b["start"]) | (a["start"] >= b["end"])


def _near(text: Column, spans: Column) -> Column:
    """``value`` and ``term`` for each word of which a part is near a span, both lower-cased."""

    def around(s: Column) -> Column:
        low, high = F.greatest(s["start"] - NEAR, F.lit(0)), s["end"] + NEAR
        before = F.regexp_extract(F.reverse(F.substring(text, F.lit(1), low)), REST, 0)
        after = F.regexp_extract(F.substring(text, high + 1, F.length(text)), REST, 0)
        begin = low - F.length(before)
        part = F.substring(text, begin + 1, high + F.length(after) - begin)
        # Places within the part, which ends no word early.
        return F.struct(s["value"].alias("value"), part.alias("part"), F.length(before).alias("low"), (s["start"] - low + F.length(before)).alias("start"), (s["end"] - low + F.length(before)).alias("end"))

    def words(w: Column) -> Column:
        found = F.filter(_terms(w["part"], lambda _: F.lit(True)), lambda t: (t["end"] > w["low"]) & (t["start"] < w["end"] + NEAR) & _apart(t, w))
        return F.transform(found, lambda t: F.struct(F.lower(w["value"]).alias("value"), F.lower(t["value"]).alias("term")))

    return F.flatten(F.transform(F.transform(spans, around), words))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc``, ``spans`` of personal data by pattern, ``near``, the words around them, and the ``text`` if it has any."""
    rows = texts(docs, id_col, text_col)
    rows = rows.select("doc", "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()))
    rows = rows.select("*", *(F.when(F.size(k) > 0, F.split("text", p, -1)).alias(f"no_{k}") for k, p in PATTERNS.items()))
    spans = (F.when(F.size(k) > 0, located(F.col(k), F.col(f"no_{k}"), k, lambda m, k=k: _valid(k, m))).otherwise(F.array()) for k in PATTERNS)
    rows = rows.select("doc", "text", F.concat(*spans).alias("spans"))
    return rows.select("doc", "spans", _near(F.col("text"), F.col("spans")).alias("near"), F.when(F.size("spans") > 0, F.col("text")).alias("text"))


def telling_words(found: DataFrame, docs: DataFrame, text_col: str = "text", disclosed: float = DISCLOSED, smoothing: float = SMOOTHING) -> DataFrame:
    """Pairs ``value``, ``term`` whose ``share`` of disclosed information is over the threshold.

    The more often a word occurs, and only near the value, the closer its share is to 1.
    One document can be enough, if the word is rare in a large corpus.
    """
    near = found.select("doc", F.explode("near").alias("n")).select("doc", "n.value", "n.term").distinct()
    pairs = near.groupBy("value", "term").agg(F.count("*").alias("both"))
    values = found.select("doc", F.explode("spans.value").alias("value")).select("doc", F.lower("value").alias("value")).distinct().groupBy("value").agg(F.count("*").alias("with_value"))
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(TERM), F.lit(0)))).alias("term"))
    terms = words.groupBy("term").agg(F.count("*").alias("with_term"))
    total = F.lit(float(max(2, found.count())))
    anywhere = F.col("with_value") / total
    with_word = (F.col("both") + smoothing * anywhere) / (F.col("with_term") + smoothing)
    share = F.log(with_word / anywhere) / -F.log(anywhere)
    return pairs.join(values, "value").join(terms, "term").where(F.col("with_value") < total).select("value", "term", share.alias("share")).where(F.col("share") >= disclosed)


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc`` and ``spans`` (kind, start, end in code points): personal data, then kind ``term``.

    A word that is telling for a value is reported wherever it stands in a text with
    that value. A null or empty text has no spans. Repeated rows get equal spans.
    """
    found = saved(personal_data(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    telling = telling_words(found, docs, text_col).select("value", "term")
    own = found.where(F.size("spans") > 0)
    values = own.select("row", F.explode(F.transform("spans", lambda s: F.lower(s["value"]))).alias("value"))
    words = own.select("row", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    # By word first: a telling word is rare, but a value can be in many texts and have many telling words.
    given = words.join(telling, "term").join(values, ["row", "value"], "left_semi").groupBy(F.col("row").alias("owner")).agg(F.collect_set("term").alias("given"))
    places = F.filter(_terms(F.col("text"), lambda m: F.array_contains("given", F.lower(m))), lambda t: F.forall("spans", lambda s: _apart(t, s)))
    terms = F.when(F.col("given").isNotNull(), places).otherwise(F.array())
    spans = F.transform(F.concat("spans", terms), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(given, F.col("row") == F.col("owner"), "left").select("doc", spans.alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with personal data generalised to its kind, such as ``[email]``, and telling words removed."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        free = s["start"] >= state["at"]
        out = F.when(free, F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), label)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    return F.aggregate(ordered, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
