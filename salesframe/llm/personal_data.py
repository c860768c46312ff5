"""Find personal data and secrets in texts, as character ranges.

Email and IP addresses, cards and phone numbers have forms that fixed patterns
find. Secrets, names, street addresses and identity numbers don't, so several
weak labelers vote on every string that could be one: known formats, lists of
given names, street words or key prefixes, and the words before it. No labeler
is trusted outright: for each kind, expectation-maximisation estimates from
their agreement over the whole corpus how reliable each is, and a naive Bayes
classifier over votes and shape, trained on the resulting probabilities,
decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import whole
from salesframe.sources.tables import read_table

# Possessive and anchored forms of the plain patterns, which find the same but take linear time.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"



@dataclass(frozen=True)
class Kind:
    """Which strings could be personal data of a kind, and the labelers that vote on them.

    Labelers are patterns: those in ``value`` look at the string itself, those
    in ``before`` at the 24 characters before it.
    """

    candidate: str
    value: dict[str, str]
    before: dict[str, str]

    @property
    def labelers(self) -> tuple[str, ...]:
        return (*self.value, *self.before)


# Frequent given names in English, French, German and Spanish.
GIVEN_NAMES = """
Alice Amy Andrew Anna Anthony Ashley Barbara Brian Charles Christopher Daniel David Deborah Donald Edward Elizabeth
Emily Emma George Jack James Jennifer Jessica John Joseph Karen Kevin Laura Linda Lisa Margaret Mark Mary Matthew
Michael Nancy Patricia Paul Peter Richard Robert Ryan Sandra Sarah Steven Susan Thomas William
Camille Céline Claire François Isabelle Jacques Jean Julien Louis Marie Mathieu Monique Nathalie Nicolas Philippe
Pierre Sophie
Andreas Claudia Dieter Hans Heike Jürgen Karl Katrin Klaus Matthias Monika Petra Sabine Stefan Ursula Wolfgang
Alejandro Ana Antonio Carlos Carmen Francisco Javier José Juan Lucía Luis Manuel Maria María Miguel Pablo Pedro Rosa Sofía
""".split()

_KEY = "A-Za-z0-9_+/"
_APART = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_STREET_WORD = r"(?:\p{Lu}\p{L}*+|avenue|boulevard|calle|chemin|de|del|der|des|du|la|las|los|plaza|rue)"
KINDS = {
    # 12 or more key characters with a letter and a digit.
    "secret": Kind(
        rf"(?<![{_KEY}])(?=[A-Za-z_+/]*+[0-9])(?=[0-9_+/]*+[A-Za-z])[{_KEY}]{{12,}}+",
        {"format": r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z0-9]{20}|[A-Za-z0-9+/]{40,})$",
         # Beginnings of keys that large services issue.
         "prefix": r"^(?:AKIA|ASIA|AIza|ghp_|gho_|ghs_|glpat|hf_|sk_live_|sk_test_|xoxb|xoxp|eyJ)",
         # Five or more runs of digits and others in turn.
         "mixture": r"^(?:(?:[0-9]++[^0-9]++){2}|(?:[^0-9]++[0-9]++){2})."},
        {"context": r"(?i)(?:token|password|passwd|pwd|secret|api.?key|access.?key|credential|bearer)[\s\"'=:]*$"}),
    # Two to four capitalised words, a title among them.
    "name": Kind(
        rf"{_APART}\p{{Lu}}\p{{L}}*+(?:\.?[ -]\p{{Lu}}\p{{L}}++){{1,3}}+",
        {"title": r"^(?:Dr|Frau|Herr|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sir)\b",
         "given name": rf"\b(?:{'|'.join(GIVEN_NAMES)})[ -]"},
        {"context": r"(?i)(?:\bname(?: is)?|\bnamed|\bi am|\bsigned|\bcontact|\bdear|\bje m'appelle|\bnom|\bich heiße"
                    r"|\bme llamo|\bnombre)[\s:,]*$"}),
    # A house number before or after the name of a street; a postal code and a town may follow.
    "street": Kind(
        rf"{_APART}(?:[0-9]{{1,5}}[A-Za-z]?,? (?:{_STREET_WORD} ){{0,5}}\p{{Lu}}\p{{L}}++"
        rf"|\p{{Lu}}\p{{L}}++(?: {_STREET_WORD}){{0,5}},? [0-9]{{1,4}}[a-z]?{_END})"
        r"(?:, [0-9]{4,5} \p{Lu}\p{L}++)?",
        {"street word": r"(?i)(?:\b(?:street|road|avenue|lane|drive|boulevard|rue|chemin|calle|avenida|plaza|paseo)"
                        r"|stra(?:ß|ss)e|weg|platz|allee|gasse)\b",
         "town": r", [0-9]{4,5} \p{Lu}"},
        {"context": r"(?i)(?:address|adresse|dirección|\blives? (?:at|in)|\bwohnt in|\bwohnhaft|\bhabite(?: au)?"
                    r"|\bvive en(?: la)?|domicil\p{L}*+)[\s:,]*$"}),
    # Seven to eighteen digits in groups, with letters at the ends.
    "identity": Kind(
        rf"{_APART}[A-Z]{{0,2}}[0-9](?:[ -]?[0-9]){{6,17}}+(?:-?[A-Z])?{_END}",
        # United States, Spain, United Kingdom, France.
        {"format": r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}-?[A-Z]|[A-Z]{2} ?(?:[0-9]{2} ?){3}[A-D]"
                   r"|[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?[0-9]{2} ?[0-9]{3} ?[0-9]{3}(?: ?[0-9]{2})?)$",
         "letter": "[A-Z]"},
        {"context": r"(?i)(?:\bssn|social security|passport|passeport|pasaporte|reisepass|ausweis|\bdni|\bnif|\btax id"
                    r"|national id|identity|sécurité sociale|insurance)(?: ?(?:number|card|no\.?|nr\.?|nummer|num))?"
                    r"[\s:#]*$"}),
}


_SPANS = "array<struct<start: int, end: int, value: string, before: string>>"
_BLOCK = 256


def _no_spans() -> Column:
    return F.array().cast(_SPANS)


def _walk(pairs: Column) -> Column:
    """Place a block of matches, given with the text before each: (at, spans), counted from the block's start."""
    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["before"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), _no_spans().alias("spans")), step)


def _join_blocks(blocks: Column) -> Column:
    """Shift each block's spans by the length of the blocks before it."""
    def step(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"),
            s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["parts"], moved).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts"))
    return F.flatten(F.aggregate(blocks, start, step)["parts"])


def find_spans(text: Column, pattern: str) -> Column:
    """All matches, leftmost first, as structs of (start, end, value, before) in characters, end exclusive.

    ``before`` is the end of the text between the previous match and this
    one. Matches are placed in blocks, so a text of very many stays cheap.
    """
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda value, before: F.struct(value.alias("value"), before.alias("before")))

    def place(found: Column) -> Column:
        # The last gap has no match. An array of one binds the matches to a name, so they are searched for once.
        count = F.size(found) - 1
        blocks = F.transform(F.sequence(F.lit(0), F.floor((count - 1) / _BLOCK).cast("int")), lambda k: _walk(
            F.slice(found, k * _BLOCK + 1, F.least(F.lit(_BLOCK), count - k * _BLOCK))))
        return F.when(count > 0, _join_blocks(blocks)).otherwise(_no_spans())

    return F.get(F.transform(F.array(pairs), place), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _base_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind with a fixed form; texts without an @ or a digit are not searched."""
    def found(pattern: str, hint: Column) -> Column:
        return F.when(hint, find_spans(text, pattern)).otherwise(_no_spans())

    digit = text.rlike("[0-9]")
    return {
        "email": found(EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(found(IP, digit), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(found(CARD, digit), lambda s: F.length(_digits(s["value"])).between(13, 19)
                         & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter(found(PHONE, F.contains(text, F.lit("+"))),
                          lambda s: F.length(_digits(s["value"])).between(9, 15)),
    }


def _signature(span: Column, kind: Kind) -> Column:
    """The labelers' votes on a candidate and its shape, as a short text with few possible values."""
    value = span["value"]
    votes = [*(value.rlike(p) for p in kind.value.values()), *(span["before"].rlike(p) for p in kind.before.values())]
    shape = [F.least(F.floor(F.length(value) / 8), F.lit(6)).cast("string"),
             F.when(value.rlike("^[0-9a-f]+$"), "hex").when(value.rlike("^[0-9A-Z]+$"), "upper").otherwise("mixed")]
    return F.concat_ws(" ", *(v.cast("int").cast("string") for v in votes), *shape)


@dataclass(frozen=True)
class Verdicts:
    """For one kind, the reliability of each labeler, and which votes and shapes make personal data."""

    reliability: dict[str, tuple[float, float]]  # the share of true candidates, and of others, it votes for
    accepted: tuple[str, ...]


def weigh_votes(counts: dict[str, int], labelers: tuple[str, ...], rounds: int = 50) -> Verdicts:
    """Fit labelers and classifier to how often each signature occurs."""
    rows = [(s.split(" "), n) for s, n in sorted(counts.items())]
    votes, k = [([int(v) for v in parts[:len(labelers)]], n) for parts, n in rows], len(labelers)
    if not rows:
        return Verdicts({}, ())
    # Labelers are presumed better than chance, with the weight of ten strings.
    rate, prior = [(0.7, 0.1)] * k, 0.0
    for _ in range(rounds):
        belief = []
        for v, _ in votes:
            odds = prior + sum(math.log(a / b if x else (1 - a) / (1 - b)) for x, (a, b) in zip(v, rate, strict=True))
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        true = sum(b * n for b, (_, n) in zip(belief, votes, strict=True))
        other = sum(n for _, n in votes) - true
        prior = math.log((true + 1) / (other + 1))
        rate = [((7 + sum(b * n * v[j] for b, (v, n) in zip(belief, votes, strict=True))) / (true + 10),
                 (1 + sum((1 - b) * n * v[j] for b, (v, n) in zip(belief, votes, strict=True))) / (other + 10))
                for j in range(k)]
    # The classifier sees the shape as well; its labels are the beliefs.
    seen: dict[tuple[int, str], list[float]] = defaultdict(lambda: [1.0, 1.0])
    total = [2.0, 2.0]
    for (parts, n), b in zip(rows, belief, strict=True):
        total = [total[0] + b * n, total[1] + (1 - b) * n]
        for j, part in enumerate(parts):
            seen[j, part][0] += b * n
            seen[j, part][1] += (1 - b) * n
    accepted = [" ".join(parts) for parts, _ in rows if math.log(total[0] / total[1]) + sum(
        math.log(seen[j, p][0] / total[0]) - math.log(seen[j, p][1] / total[1]) for j, p in enumerate(parts)) > 0]
    return Verdicts(dict(zip(labelers, rate, strict=True)), tuple(accepted))


def _candidates(text: Column, name: str) -> Column:
    """Strings that could be of a kind; only names are looked for in texts without a digit."""
    spans = find_spans(text, KINDS[name].candidate)
    return spans if name == "name" else F.when(text.rlike("[0-9]"), spans).otherwise(_no_spans())


def fit_labelers(docs: DataFrame, text_col: str = "text") -> dict[str, Verdicts]:
    """Let the labelers vote on every candidate of the corpus; only counts per signature reach the driver."""
    text = whole(F.col(text_col))

    def voted(name: str) -> Column:
        return F.transform(_candidates(text, name), lambda s: F.struct(
            F.lit(name).alias("kind"), _signature(s, KINDS[name]).alias("signature")))

    marked = F.concat(*map(voted, KINDS))
    counts: dict[str, dict[str, int]] = {name: {} for name in KINDS}
    for row in docs.select(F.explode(marked).alias("found")).groupBy("found.kind", "found.signature").count().collect():
        counts[row["kind"]][row["signature"]] = row["count"]
    return {name: weigh_votes(own, KINDS[name].labelers) for name, own in counts.items()}


def find_personal_data(docs: DataFrame, verdicts: dict[str, Verdicts], text_col: str = "text",
                       into: str = "personal") -> DataFrame:
    """Add a struct ``into`` of arrays email, ip, card, phone, secret, name, street and identity.

    Each has (start, end) in characters. Within a kind, spans go by position
    and don't overlap; those of different kinds may. A name includes its title,
    a street its house number and town. Missing and empty texts have none.
    Rows are searched one by one, so repeated rows get equal results. An input
    column named like ``into`` is replaced; other columns stay.
    """
    out = docs.drop(into).withColumn("_text", whole(F.col(text_col)))
    text = F.col("_text")

    def accepted(name: str) -> Column:
        if not (signatures := verdicts[name].accepted):
            return _no_spans()
        return F.filter(_candidates(text, name), lambda s: _signature(s, KINDS[name]).isin(*signatures))

    places = {name: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
              for name, spans in (_base_spans(text) | {name: accepted(name) for name in KINDS}).items()}
    return out.withColumn(into, F.struct(*(spans.alias(name) for name, spans in places.items()))).drop("_text")


def _listed(found: Column, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans, by kind and position, joined by commas."""
    def listed(kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*(listed(kind) for kind in kinds)), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_labelers(docs))
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *(F.size(f"personal.{kind}").cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(F.col("personal"), base), 256).alias("base_sha256"),
        _listed(F.col("personal"), (*base, *KINDS)).alias("spans"))
