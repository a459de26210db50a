"""Scan of texts for secrets: known forms of credentials, and strings whose characters look drawn at random.

The second kind is found by Shannon entropy in a window that slides over each candidate string. The window's character
counts are kept up to date as one character enters and one leaves. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known forms, in the order in which spans that start together are listed: pattern and least length of the
#: group that must reach it.
KNOWN_FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

WINDOW = 20
#: A candidate: a run of characters of usual encodings, as long as the window at least.
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"

#: A run inside a candidate. Paths, assignments and joined names hold several.
RUN = rf"[A-Za-z0-9]{{{WINDOW},}}"

#: Character classes, from the narrowest: name, pattern of the whole string, bits per character from which a window looks
#: random, and whether windows that read like words are passed over. All but a few in a hundred random strings of 20
#: characters reach these bits. Only keys of the last class hold signs between letters, so only they are found across runs.
CLASSES = (
    ("hexadecimal", r"^[0-9a-fA-F]+$", 3.1, False),
    ("letters", r"^[A-Za-z]+$", 3.3, True),
    ("capitals and digits", r"^[A-Z0-9]+$", 3.3, True),
    ("small letters and digits", r"^[a-z0-9]+$", 3.4, True),
    ("base64", r"^(?=.*[0-9+])(?=.*[a-z])(?=.*[A-Z]).+$", 3.8, True),
)

#: Common pairs of letters in English, German, French and Spanish. Long words vary their letters as much as random strings
#: do, but 8 or more of the 19 pairs in a window of words stand here, against 3 or 4 in a random one.
COMMON_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce "
    "li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr nc et ut ss so rs un lo ge ie ee em ad ol rt po "
    "na ul ni ts mo pa im mi ai sh ir id os am ci vi ig ld mp ab ei au sc nz tz ue qu ft eu ux pf ht af ug")
WORD_PAIRS = 8

#: Strings that are public or no secret: identifiers in the form of a UUID, and runs with the alphabet, a row of keys or
#: digits in order, or with the name of a sample or placeholder. What stands beside them in a candidate is still judged.
ALLOWED = (r"(?:wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
           r"|(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"
           r"|(?<![0-9A-Za-z])[0-9A-Za-z]*?(?:(?i:abcdefghij|qwertyuiop|example|sample|placeholder|changeme|xxxx)|0123456789|1234567890)"
           r"[0-9A-Za-z]*)[/=_-]*")

#: Parts of paths, links and joined names: words, also several with capitals between them, with a number behind, and numbers.
#: As long as a window, a part may be a key of letters alone and is judged.
NAMES = (rf"(?<![A-Za-z0-9+])(?![A-Za-z0-9]{{{WINDOW}}})(?:(?:[A-Z]?[a-z]{{3,}}|[A-Z]{{3,}})+[0-9]{{0,4}}|[0-9]{{1,8}})(?![A-Za-z0-9+])[/_-]*")

#: Where a candidate is taken apart before it is judged. Keys hold '=' at their end only; elsewhere it follows a name.
CUTS = f"{ALLOWED}|{NAMES}|=+(?=[^=])"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not again at every element of the arrays that ``use`` goes through."""
    return F.element_at(F.transform(F.array(value), use), 1)


def before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all numbers before it combined (0 for the first), by an operation like sum or maximum.

    Appending to an array copies it, so the array is cut into parts of about the root of its length; within a part and from
    part to part the copies stay short, also for arrays of many thousands."""
    zero = F.lit(0)

    def scanned(part: Column) -> Column:
        grown = F.aggregate(part, F.array(zero), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))
        return bound(grown, lambda all_: F.slice(all_, 1, F.size(all_) - 1))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, zero, combine))
        return F.flatten(F.zip_with(parts, scanned(totals), lambda part, before: F.transform(scanned(part), lambda x: combine(x, before))))

    def cut(values: Column) -> Column:
        step = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), step), lambda i: F.slice(values, i, step))

    return bound(bound(values, cut), joined)


def placed(gaps: Column, hits: Column) -> Column:
    """``hits`` as structs of start, end and hit, each behind the gap of its number; positions count characters."""
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"), hit.alias("hit")))

    def spans(pairs: Column) -> Column:
        before = before_each(F.transform(pairs, lambda pair: pair["gap"] + pair["size"]), lambda a, b: a + b)
        return F.zip_with(pairs, before, lambda pair, at: F.struct(
            (at + pair["gap"]).alias("start"), (at + pair["gap"] + pair["size"]).alias("end"), pair["hit"].alias("hit")))

    return bound(pairs, spans)


def located(text: Column, hits: Column, pattern: str) -> Column:
    """``hits`` (all matches of ``pattern`` in ``text``) as structs of start, end and hit.

    A split by the same pattern gives the text between the matches, and their lengths add up to the positions."""
    return placed(F.slice(F.split(text, pattern, -1), 1, F.size(hits)), hits)


def left_over(text: Column, pattern: str) -> Column:
    """What stands before, between and after the matches of ``pattern`` in ``text``, as structs like those of ``located``."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return placed(F.concat(F.array(F.lit("")), hits), F.split(text, pattern, -1))


def window_entropy(value: Column, window: int = WINDOW, word_pairs: Column | None = None) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row of ``value``; with
    ``word_pairs`` only of windows that hold fewer common pairs of letters than that.

    With counts c of a full window, entropy is log2(w) - sum(c log2 c) / w. The sum changes by two terms at each step.
    Values shorter than the window give 0."""

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def highest(signs: Column) -> Column:
        """``signs``: for each character its number among the different ones, and whether it makes a common pair with the one before."""
        at_place = lambda at: F.element_at(signs, at)

        def step(state: Column, at: Column) -> Column:
            entering = at_place(at)["symbol"]
            leaving = F.when(at > window, at_place(at - window)["symbol"]).otherwise(F.lit(0))
            grown = F.element_at(state["counts"], entering)
            shrunk = F.element_at(state["counts"], F.greatest(leaving, F.lit(1)))
            change = F.when(entering == leaving, F.lit(0.0)).otherwise(
                term(grown + 1) - term(grown) + F.when(leaving > 0, term(shrunk - 1) - term(shrunk)).otherwise(F.lit(0.0)))
            total = state["total"] + change
            counts = F.transform(state["counts"], lambda count, i: count + (i + 1 == entering).cast("int") - (i + 1 == leaving).cast("int"))
            spare = state["spare"]
            if word_pairs is not None:
                spare = spare - at_place(at)["common"] + F.when(at > window, at_place(at - window + 1)["common"]).otherwise(F.lit(0))
            least = F.when((at >= window) & (spare > 0), F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"), spare.alias("spare"))

        start = F.struct(F.array_repeat(F.lit(0), F.array_max(F.transform(signs, lambda sign: sign["symbol"]))).alias("counts"), F.lit(0.0).alias("total"), full.alias("least"),
                         (F.lit(window) if word_pairs is None else word_pairs).alias("spare"))
        return F.aggregate(F.sequence(F.lit(1), F.size(signs)), start, step, lambda state: (full - state["least"]) / window)

    def numbered(letters: Column) -> Column:
        pair = lambda i: F.translate(F.concat(F.get(letters, i - 1), F.get(letters, i)), _UPPER, _LOWER)
        common = lambda i: F.when((i > 0) & (F.instr(F.lit(COMMON_PAIRS), pair(i)) > 0), 1).otherwise(0)
        return bound(F.array_distinct(letters), lambda symbols: F.transform(letters, lambda letter, i: F.struct(
            F.array_position(symbols, letter).cast("int").alias("symbol"), common(i).alias("common"))))

    full = F.log2(F.lit(float(window))) * window
    return F.when(F.length(value) >= window, bound(bound(F.split(value, ""), numbered), highest)).otherwise(F.lit(0.0))


def looks_random(value: Column) -> Column:
    """Whether a string reaches the entropy of its character class."""
    bar, word_pairs = F.lit(None).cast("double"), F.lit(WINDOW)
    for _, pattern, bits, wordy in reversed(CLASSES):
        bar = F.when(value.rlike(pattern), F.lit(bits)).otherwise(bar)
        word_pairs = F.when(value.rlike(pattern), F.lit(WORD_PAIRS if wordy else WINDOW)).otherwise(word_pairs)
    return F.when(bar.isNull(), F.lit(False)).otherwise(window_entropy(value, word_pairs=word_pairs) >= bar)


def random_spans(candidate: Column) -> Column:
    """The parts of a located candidate that look random: each piece between the cuts as a whole if that looks random,
    otherwise those of its runs that do."""

    def inside(outer: Column, parts: Column) -> Column:
        return F.transform(parts, lambda part: F.struct(
            (outer["start"] + part["start"]).alias("start"), (outer["start"] + part["end"]).alias("end"), part["hit"].alias("hit")))

    def judged(piece: Column) -> Column:
        runs = inside(piece, located(piece["hit"], F.regexp_extract_all(piece["hit"], F.lit(RUN), F.lit(0)), RUN))
        return F.when(looks_random(piece["hit"]), F.array(piece)).otherwise(F.filter(runs, lambda run: looks_random(run["hit"])))

    return F.flatten(F.transform(inside(candidate, left_over(candidate["hit"], CUTS)), judged))


def find_secrets(docs: DataFrame, text: str = "text", spans_to: str = "secret_spans") -> DataFrame:
    """``docs`` with a column ``spans_to`` (which replaces one of that name): structs of kind, start, end and
    value_start, ordered by start, then by kind (assign, access, hex, entropy). Positions count characters, ends are
    exclusive; value_start is where the secret itself begins, after the name it is assigned to.

    Matches of one kind never overlap, those of different kinds may. Empty and NULL texts have no spans."""
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = {kind: pattern for kind, (pattern, _, _) in KNOWN_FORMS.items()} | {"entropy": CANDIDATE}
    patterns["hex"] = r"[0-9a-f]{24,}"  # the runs of any length that are long enough
    patterns["access"] = r"AKIA[A-Z0-9]{16,}"
    hits = {kind: f"_secret_hits_{kind}" for kind in patterns}
    found = docs.withColumns({hits[kind]: F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()})

    def spans(rank: int, kind: str) -> Column:
        all_hits = F.col(hits[kind])
        value = lambda hit: F.regexp_extract(hit, KNOWN_FORMS["assign"][0], 2) if kind == "assign" else hit
        places = located(body, all_hits, patterns[kind])
        if kind == "entropy":
            kept = F.flatten(F.transform(places, random_spans))
        else:
            kept = F.filter(places, lambda span: F.length(value(span["hit"])) >= KNOWN_FORMS[kind][2])
        made = F.transform(kept, lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), span["end"].alias("end"),
            (span["end"] - F.length(value(span["hit"]))).alias("value_start")))
        none = F.expr("CAST(array() AS array<struct<start:int,rank:int,kind:string,end:int,value_start:int>>)")
        return F.when(F.size(all_hits) > 0, made).otherwise(none)

    ordered = F.array_sort(F.concat(*[spans(rank, kind) for rank, kind in enumerate(patterns)]))
    return found.withColumn(spans_to, F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value_start"].alias("value_start")))).drop(*hits.values())


def spans_text(spans: Column, *kinds: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas; with ``kinds`` only those."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay. Overlapping secrets give
    one mark. NULL texts stay NULL."""
    spans = "_spans_to_redact"
    scanned = find_secrets(docs, text, spans)
    body = F.col(text)

    def cleaned(spans: Column) -> Column:
        """What stands before each secret that no earlier one overlaps, a mark, and so on, and the rest of the text."""
        done = before_each(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        kept = F.filter(F.zip_with(spans, done, lambda s, at: F.struct(at.alias("from"), s["value_start"].alias("to"))), lambda gap: gap["to"] >= gap["from"])
        return F.concat(bound(kept, joined), F.substring(body, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(body)))

    def joined(gaps: Column) -> Column:
        """Finding a place in a text takes the longer the further it is, so gaps are cut from parts of the text."""
        step = F.ceil(F.sqrt(F.size(gaps))).cast("int")

        def of_part(part: Column) -> Column:
            first = F.element_at(part, 1)["from"]
            stretch = F.substring(body, first + 1, F.element_at(part, -1)["to"] - first)
            return bound(stretch, lambda stretch: F.array_join(F.transform(part, lambda gap: F.concat(
                F.substring(stretch, gap["from"] - first + 1, gap["to"] - gap["from"]), F.lit(mark))), ""))

        return F.array_join(F.transform(F.sequence(F.lit(1), F.size(gaps), step), lambda i: bound(F.slice(gaps, i, step), of_part)), "")

    by_value = F.array_sort(F.transform(F.col(spans), lambda s: F.struct(s["value_start"].alias("value_start"), s["end"].alias("end"))))
    return scanned.withColumn(text, F.when(F.size(spans) > 0, bound(by_value, cleaned)).otherwise(body)).select(*docs.columns)
