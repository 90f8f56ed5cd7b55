"""Finding and masking secrets in texts, in built-in Spark functions alone.

Three patterns find assignments, access keys and long hex strings. Other
secrets have no fixed form but look random: for every long string of key
characters a window slides over it, and the Shannon entropy of the window is
kept up to date from counts that change by one character in and one out. What
is too random for its character class is a secret unless the allow-list names
its form. Of a path, every part that is long enough is judged by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK = "[secret]"

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
ASSIGN_MIN_CHARS = 8

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Least entropy, in bits per character, of a random-looking window by the
# characters of the whole string; random text of 20 characters has about 3.3
# bits over hex digits, 3.8 over digits and letters of one case and 4.0 over all
# letters and digits. A word with a number after it is less random than it looks.
MIN_ENTROPY = [(r"^[0-9A-Fa-f]+$", 3.0), (r"^([a-z]+|[A-Z]+)[0-9]+$", 3.7), (r"^([a-z0-9]+|[A-Z0-9]+)$", 3.4),
               (r"^[A-Za-z0-9]+$", 3.7), (r"", 3.8)]
# Forms that are no secrets: words and rulers without digits, numbers, UUIDs,
# dates in names, and lower-case names joined by hyphens or underscores.
ALLOWED = [
    r"^[^0-9]*$", r"^[^A-Za-z]*$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^([a-z]+|[0-9]+)([_-]+([a-z]+|[0-9]+))+$", r"(?i)example|xxxx|12345678",
]

# A path starts with a slash or has three, and one of its parts is a name; keys
# in base64 have slashes too, but no names between them.
SLASHES = r"^/|/.*/.*/"
NAME_IN_PATH = r"(^|/)([a-z]{3,}|[A-Z][a-z]{2,}|[A-Z]{3,})[0-9]*([_-][A-Za-z0-9]+)*(/|$)"
# Parts of a path that are words and numbers joined by hyphens or underscores.
TITLE = r"^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([_-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*$"

KINDS = ["assign", "access", "hex", "entropy"]
_SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Every match of ``pattern``, left to right without overlaps, with its place in code points."""
    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("gap"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

        def add(state: Column, step: Column) -> Column:
            begin = state["at"] + F.length(step["gap"])
            end = begin + F.length(step["found"])
            span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                            step["found"].alias("found"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(_SPANS).alias("spans"))

        return F.when(F.size(found) > 0, F.aggregate(steps, start, add)["spans"]).otherwise(F.array().cast(_SPANS))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _highest_entropy(found: Column) -> Column:
    """The highest entropy of any window of ``WINDOW`` characters.

    With n counts c that sum to w, the entropy is log2(w) - sum(c * log2(c)) / w,
    so only the two counts that a step changes alter the sum.
    """
    weight = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(0.0)

    def slide(codes: Column) -> Column:
        steps = F.transform(codes, lambda code, i: F.struct(
            code.alias("new"), F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(-1).alias("old"),
            (i >= WINDOW - 1).alias("full")))
        state = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(float(WINDOW * WINDOW)).alias("least"))

        def step(state: Column, s: Column) -> Column:
            counts, same = state["counts"], s["new"] == s["old"]
            n_new, n_old = F.get(counts, s["new"]), F.coalesce(F.get(counts, s["old"]), F.lit(0))
            total = state["total"] + F.when(same, 0.0).otherwise(
                weight(n_new + 1) - weight(n_new) + weight(n_old - 1) - weight(n_old))
            changed = F.transform(counts, lambda n, k: n + (k == s["new"]).cast("int") - (k == s["old"]).cast("int"))
            return F.struct(changed.alias("counts"), total.alias("total"),
                            F.when(s["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

        return F.log2(F.lit(WINDOW)) - F.aggregate(steps, state, step)["least"] / WINDOW

    return _let(F.transform(F.split(found, ""), F.ascii), slide)


def _random(found: Column) -> Column:
    """Whether a string, or a long part of it if it is a path, is too random for its characters."""
    parts = F.filter(F.split(found, "/"), lambda part: (F.length(part) >= WINDOW) & ~part.rlike(TITLE))
    return F.exists(F.when(found.rlike(SLASHES) & found.rlike(NAME_IN_PATH), parts).otherwise(F.array(found)), _too_random)


def _too_random(found: Column) -> Column:
    """Whether a string is too random for its characters and of no allowed form."""
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | found.rlike(form)
    least = F.lit(None).cast("double")
    for form, bits in reversed(MIN_ENTROPY):
        least = F.when(found.rlike(form), bits).otherwise(least)
    return F.when(allowed, False).otherwise(_highest_entropy(found) >= least)


def secret_spans(text: Column) -> Column:
    """All spans of a text, by start and then kind: start, kind (index of ``KINDS``), end, found.

    A random-looking string counts only where no pattern already found part of it.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= ASSIGN_MIN_CHARS)
    known = F.concat(assigned, _matches(text, ACCESS, "access"), _matches(text, HEX, "hex"))

    def add_random(known: Column) -> Column:
        free = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.concat(known, F.filter(_matches(text, CANDIDATE, "entropy"), lambda s: free(s) & _random(s["found"])))

    return F.array_sort(_let(known, add_random))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: counts of the pattern kinds, a digest of their spans, and all spans.

    A null text counts as empty. Positions are code points, ends exclusive.
    """
    of = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("_spans", lambda s: s["kind"] != KINDS.index("entropy"))
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("_spans")).select(
        id_col, of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("_spans")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each stretch of ``spans`` (in order of start) replaced by ``MASK``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        between = F.array(F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], between)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    join = lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, join))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` masked and all other columns as they were."""
    found = docs.select(F.struct("*").alias("doc"), secret_spans(F.col(text_col)).alias("spans"))
    text = masked(F.col("doc")[text_col], F.col("spans"))
    return found.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
