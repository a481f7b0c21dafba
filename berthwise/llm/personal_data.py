"""Find personal data: e-mail and network addresses, card and phone numbers, names of people.

Four kinds have a strict form and are always reported. Everything else that looks like an address,
a number or a name is only a candidate. Labelers vote on candidates: one by form, one by a list
of known values, one by the words before. None of them is right every time, so expectation
maximisation estimates from their agreement how far each can be trusted. Its soft labels train the
classifier that decides, which also sees the shape of a candidate and the word before it.

The whole job consists of SQL expressions, aggregates and MLlib; no Python runs on the workers.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwise.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "name")

# Possessive quantifiers and the look behind let a scan pass every character a few times at most,
# even in a text that is one unbroken run of letters or digits.
_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"
STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}(?:\.{_HOST})++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    # Only whole runs of 13 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?:\x20?[\[({]\x20?(?i:at|@)\x20?[\])}]\x20?|\x20(?i:at)\x20)"
_DOT = r"(?:\.|\x20?[\[({]\x20?(?i:dot|\.)\x20?[\])}]\x20?|\x20(?i:dot)\x20)"
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora"
_WORD = r"\p{Lu}\p{Ll}++"
CANDIDATES = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++{_AT}{_HOST}(?:{_DOT}{_HOST})++",
    "phone": r"(?<![\w+.)-])(?<![0-9+)][\x20(.-]{1,2})\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-][0-9]{3,5}(?![\x20.-]?[0-9]|\w)",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?:(?:{_TITLES})\.?\x20{_WORD}|{_WORD}[\x20-](?!(?:{_TITLES})\b){_WORD})(?:[\x20-]{_WORD}){{0,2}}+(?!\p{{L}})",
}

#: Endings of host names, calling codes and first names that count as known.
HOST_ENDINGS = "com org net edu gov info io eu uk us ca au de at ch fr be es mx ar it pt br nl se pl jp in".split()
CALLING_CODES = "1 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 61 64 81 82 86 90 91".split()
FIRST_NAMES = """
    James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph
    Jessica Thomas Sarah Charles Karen Daniel Nancy Emma Oliver Peter Paul Anna Maria Hans Klaus Petra Sabine Stefan
    Jürgen Monika Wolfgang Ursula Jean Pierre Michel Marie Nathalie Isabelle Philippe François Claire José Juan Carmen
    Antonio Manuel Francisco Ana Luis Carlos Laura Pedro Lucía Miguel Elena
""".split()

# Per kind and labeler: the column it looks at, what it takes for personal and what for anything else.
_LABELERS = {
    "email": {
        "form": ("found", r"@|(?i)[\[({]\s?at\s?[\])}]|(?i)\sdot\s", r"\s"),
        "listed": ("found", rf"(?i)[^a-z](?:{'|'.join(HOST_ENDINGS)})$", r"."),
        "context": ("before", r"(?i)(?:mail|contact|write to|reach|kontakt|correo|courriel)[^.\n]*$", r"(?i)(?://|www\.)\S*$"),
    },
    "phone": {
        "form": ("found", r"^(?:\+|\(|0)", r"^(?:(?:19|20)[0-9]{2}\b|97[89]\b)"),
        "listed": ("found", rf"^(?:\+(?:{'|'.join(CALLING_CODES)})|\(?0?8(?:00|88|77|66)\b)", r"^\+"),
        "context": (
            "before",
            r"(?i)(?:tel|phone|call|fax|mobile|cell|anruf|llam|appel)[^\n]{0,15}$",
            r"(?i)(?:isbn|version|order|invoice|part|page|serial|n[or]\.|[#$€])\W{0,3}$",
        ),
    },
    "name": {
        "form": (
            "found",
            rf"^(?:{_TITLES})\b",
            r"\b(?:Licen[cs]e|Public|General|University|Company|Street|Commons|Version|Foundation|Software)\b",
        ),
        "listed": ("found", rf"(?:^|\s)(?:{'|'.join(FIRST_NAMES)})(?:\s|$)", r"^(?:The|This|A|An|In|Der|Die|Das|Le|La|El)\s"),
        "context": (
            "before",
            r"(?i)\b(?:name|signed|sincerely|regards|dear|contact|sir|nom|nombre)\W{1,3}$",
            r"(?i)(?:^|\s)(?:the|under|der|die|das|le|la|el)\s$",
        ),
    },
}
LABELERS = ("form", "listed", "context")

#: Rounds of expectation maximisation.
ROUNDS = 12
# What is believed of labelers and of candidates before any count, in rows.
_RIGHT, _WRONG = 16.0, 4.0
_PERSONAL, _OTHER = 4.0, 16.0
# Characters before a candidate that labelers see.
_BEFORE = 40
_HITS = "array<struct<kind:string,strict:boolean,place:int,found:string,gap:struct<length:bigint,before:string>>>"
_FEATURES = ("kind", *(f"{x}_vote" for x in LABELERS), "shape", "word")


def _hits(found: str, kind: str, strict: bool) -> Column:
    """All matches in ``found`` with the text before each, back to the previous match.

    The last entry has no match, only the rest of the text. Texts without a match aren't split.
    """
    pattern = (STRICT if strict else CANDIDATES)[kind]
    gaps = F.transform(
        F.split("text", pattern, -1),
        lambda gap: F.struct(F.length(gap).cast("long").alias("length"), F.right(gap, F.lit(_BEFORE)).alias("before")),
    )

    def hit(x: Column, place: Column) -> Column:
        fixed = F.lit(kind).alias("kind"), F.lit(strict).alias("strict")
        return F.struct(*fixed, place.alias("place"), x["found"].alias("found"), x["gap"].alias("gap"))

    hits = F.transform(F.arrays_zip(F.col(found).alias("found"), gaps.alias("gap")), hit)
    return F.when(F.size(found) > 0, hits).otherwise(F.array().cast(_HITS))


def _scan(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``hits`` of every document: all matches, without the text."""
    patterns = {f"strict_{kind}": (kind, True) for kind in STRICT} | {f"other_{kind}": (kind, False) for kind in CANDIDATES}
    found = [
        F.regexp_extract_all("text", F.lit((STRICT if strict else CANDIDATES)[kind]), F.lit(0)).alias(name)
        for name, (kind, strict) in patterns.items()
    ]
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).select("*", *found)
    hits = F.flatten(F.array(*(_hits(name, *pattern) for name, pattern in patterns.items())))
    return texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", hits.alias("hits"))


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid() -> Column:
    digits = F.regexp_replace("found", "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(F.col("kind") == "ip", F.col("found").rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(F.col("kind") == "card", _luhn(digits))
        .when(F.col("kind") == "phone", F.length(digits).between(F.when(F.col("strict"), 9).otherwise(7), 15))
        .otherwise(True)
    )


def _spans(scanned: DataFrame) -> DataFrame:
    """One row per match that passes its kind's test, with ``start`` and ``end`` in code points."""
    hits = scanned.select("row", F.inline("hits")).where(F.col("found").isNotNull())
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("found")
    ends = F.sum(F.col("gap.length") + length).over(so_far)
    placed = hits.withColumn("end", ends).withColumn("start", F.col("end") - length)
    return placed.where(_valid()).select("row", "kind", "strict", "start", "end", "found", F.col("gap.before").alias("before"))


def _votes(spans: DataFrame) -> DataFrame:
    """Adds each labeler's vote (1 personal, -1 anything else, 0 no opinion) and what else describes a span."""
    for labeler in LABELERS:
        vote = F.lit(0)
        for kind, own in _LABELERS.items():
            column, yes, no = own[labeler]
            said = F.when(F.col(column).rlike(yes), 1).when(F.col(column).rlike(no), -1).otherwise(0)
            vote = F.when(F.col("kind") == kind, said).otherwise(vote)
        spans = spans.withColumn(labeler, vote).withColumn(f"{labeler}_vote", F.concat_ws(":", "kind", labeler))
    shape = F.regexp_replace(F.regexp_replace("found", r"\p{Ll}+", "a"), r"\p{Lu}+", "A")
    shape = F.regexp_replace(F.regexp_replace(shape, "[0-9]", "9"), r"(?:A?a[\x20-]?){4,}", "a..")
    word = F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1))
    return spans.withColumn("shape", F.concat_ws(":", "kind", F.left(shape, F.lit(30)))).withColumn("word", word)


def _belief(weights: dict[str, float]) -> Column:
    """Probability that a candidate is personal, from its votes and the labelers' weights."""
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    votes = [F.concat_ws(":", "kind", F.lit(labeler), F.col(labeler).cast("string")) for labeler in LABELERS]
    total = sum((F.coalesce(F.try_element_at(table, vote), F.lit(0.0)) for vote in votes), table[F.col("kind")])
    return 1 / (1 + F.exp(-total))


def _weights(seen: dict[tuple[str, str, int], tuple[float, float]]) -> dict[str, float]:
    """Log odds from how many personal and other candidates each labeler voted for and against."""
    weights = {}
    for kind in _LABELERS:
        # Every labeler has a row for every candidate, so any of them counts the candidates.
        personal, other = (sum(seen.get((kind, LABELERS[0], vote), (0, 0))[side] for vote in (1, 0, -1)) for side in (0, 1))
        weights[kind] = math.log((personal + _PERSONAL) / (other + _OTHER))
        for labeler in LABELERS:
            (yes, yes_other), (no, no_other) = (seen.get((kind, labeler, vote), (0, 0)) for vote in (1, -1))
            personal, other = yes + no + _RIGHT + _WRONG, yes_other + no_other + _RIGHT + _WRONG
            # A labeler may be of no use, but its vote never counts as its own opposite.
            speaks_for = math.log((yes + _RIGHT) / personal) - math.log((yes_other + _WRONG) / other)
            speaks_against = math.log((no + _WRONG) / personal) - math.log((no_other + _RIGHT) / other)
            weights[f"{kind}:{labeler}:1"] = max(speaks_for, 0.0)
            weights[f"{kind}:{labeler}:-1"] = min(speaks_against, 0.0)
    return weights


def labeler_weights(votes: DataFrame, rounds: int = ROUNDS) -> dict[str, float]:
    """How much each vote speaks for a candidate being personal, in log odds, per kind.

    Estimated by expectation maximisation from how labelers agree, starting from labelers that are
    right four times in five. Each round is one aggregate over the combinations of votes that occur,
    a few dozen rows. Keys are a kind (its own odds) or ``kind:labeler:vote``.
    """
    ballots = cut_lineage(votes.groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("rows")))
    single = F.inline(F.array(*(F.struct(F.lit(x).alias("labeler"), F.col(x).alias("vote")) for x in LABELERS)))
    weights = _weights({})
    for _ in range(rounds):
        believed = ballots.withColumn("belief", _belief(weights)).select("kind", "rows", "belief", single)
        sums = believed.groupBy("kind", "labeler", "vote").agg(
            F.sum(F.col("rows") * F.col("belief")), F.sum(F.col("rows") * (1 - F.col("belief")))
        )
        weights = _weights({(kind, labeler, vote): (yes, no) for kind, labeler, vote, yes, no in sums.collect()})
    return weights


def fit_classifier(votes: DataFrame) -> PipelineModel | None:
    """The classifier of candidates, trained on the labelers' pooled belief; None without any span."""
    belief = votes.withColumn("belief", _belief(labeler_weights(votes)))
    sides = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight")),
        )
    )
    # Spans that look alike are one weighted row.
    rows = belief.select(*_FEATURES, sides).groupBy(*_FEATURES, "col.label").agg(F.sum("col.weight").alias("weight"))
    rows = cut_lineage(rows.where("weight > 0"))
    if rows.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14)
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50)
    return PipelineModel([hasher, regression.fit(hasher.transform(rows))])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, sorted by kind as in ``KINDS`` and by start.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``strict``. Strict
    spans match their kind's form: dotted addresses with parts up to 255, card numbers of 13 to 19
    digits with a right check digit, phone numbers with a plus and 9 to 15 digits. The others were
    chosen by the classifier. A null or empty text has none. Every row gets its own result, repeated
    rows and rows without ``doc_id`` too.
    """
    scanned = cut_lineage(_scan(documents))
    votes = _votes(_spans(scanned))
    judged = votes.where(F.col("kind").isin(list(_LABELERS)))
    model = fit_classifier(judged)
    chosen = votes.where("strict")
    if model is not None:
        chosen = chosen.unionByName(model.transform(judged.where("not strict")).where("prediction = 1").select(chosen.columns))
    rank = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind"))
    span = F.struct(rank.alias("rank"), "start", "end", "kind", "strict")
    spans = chosen.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>")
    plain = F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"], s["strict"]))
    return scanned.join(spans, "row", "left").select("doc_id", F.coalesce(plain, none).alias("spans"))
