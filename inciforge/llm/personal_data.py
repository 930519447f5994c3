"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Exact rules find well-formed data. Generous patterns then propose further spans, such as
``jo (at) host (dot) org`` or a phone number without its country code, and boosted trees
judge each by its format and by the words around it. Those above their kind's calibrated
threshold are added. The fitted trees become a column expression, so texts are scanned,
judged and redacted in one pass of native Spark functions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_SPAN = "array<struct<kind:int,start:bigint,end:bigint>>"
_HIT = "array<struct<start:bigint,end:bigint,hit:string,before:string>>"
_BLOCK = 256  # matches gathered at a time

# Possessive repeats and "not behind such a character" keep long runs of characters linear.
_LOCAL = "A-Za-z0-9._%+-"
_RULES = (
    (r"(?:(?<![" + _LOCAL + r"])|\G)[" + _LOCAL + r"]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    (r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    (r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]"),
    (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
)
_PROPOSALS = (
    (r"(?i)(?<![\w.+-])[\w.+-]{1,64}(?: ?[(\[] ?at ?[)\]] ?[\w-]{1,63}(?: ?(?:[(\[] ?dot ?[)\]]| dot |\.) ?[\w-]{2,63}){1,4}"
     r"| at [\w-]{1,63}(?: dot [\w-]{2,63}){1,4})",
     r"(?i)[(\[] ?at ?[)\]]| at [\w-]+ dot "),
    (r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){2,7}:?[0-9A-Fa-f]{1,4}(?![\w:])", "[0-9A-Fa-f]:[0-9A-Fa-f]"),
    (r"(?<![\w.-])[0-9]{4}(?:[ ./-]{1,2}[0-9]{4}){2}[ ./-]{1,2}[0-9]{1,7}(?!\w)", r"[0-9]{4}[ ./-]{1,2}[0-9]{4}"),
    (r"(?<![\w+.-])\(?[0-9][0-9 ()./-]{5,22}[0-9](?!\w)", r"[0-9][0-9 ()./-]{5}"),
)
_CUES = ("mail|write|contact|reach", "ip|host|address|server|gateway", "card|visa|credit|debit|paid",
         "tel|phone|call|mobile|fax|dial|ring")
_FEATURES = ("kind", "digits", "length", "groups", "longest", "dashes", "dots", "brackets", "blanks", "colons",
             "cue", "counter_cue", "date", "word_dot")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is mentioned."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hits(text: Column, pattern: str, trigger: str) -> Column:
    """Matches with their start and end in code points, and the 24 characters before them.

    Gaps and matches alternate, so positions are running sums. Every append copies the array
    it extends; matches are gathered in blocks first, so that texts with very many stay fast.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.array().cast(_HIT)

    def last(characters: Column) -> Column:
        return F.substring(characters, -24, 24)

    def step(acc: Column, part: Column) -> Column:
        start, before = acc["at"] + F.length(part["gap"]), last(F.concat(acc["tail"], part["gap"]))
        end = start + F.length(part["hit"])
        hit = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit"), before.alias("before"))
        return F.when(part["hit"].isNull(), acc).otherwise(F.struct(
            end.alias("at"), last(F.concat(before, part["hit"])).alias("tail"), F.concat(acc["out"], F.array(hit)).alias("out")))

    def gather(parts: Column) -> Column:
        def block(acc: Column, number: Column) -> Column:
            inner = F.aggregate(F.slice(parts, number * _BLOCK + 1, F.lit(_BLOCK)),
                                F.struct(acc["at"].alias("at"), acc["tail"].alias("tail"), none.alias("out")), step)
            return _let(inner, lambda i: F.struct(i["at"].alias("at"), i["tail"].alias("tail"),
                                                  F.concat(acc["out"], F.array(i["out"])).alias("out")))

        return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(parts) / _BLOCK).cast("int")),
                           F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("tail"), F.array().cast(f"array<{_HIT}>").alias("out")),
                           block, lambda acc: F.flatten(acc["out"]))

    return F.when(text.rlike(trigger), _let(parts, gather)).otherwise(none)


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _well_formed(kind: int, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == 1:
        return F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255)
    if kind == 2:
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == 3 else F.lit(True)


def _base_spans(text: Column) -> Column:
    """Spans of the exact rules, by kind and start."""
    def of(kind: int) -> Column:
        found = F.filter(_hits(text, *_RULES[kind]), lambda m: _well_formed(kind, m["hit"]))
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))

    return F.concat(*(of(k) for k in range(4))).cast(_SPAN)


def _proposals(text: Column) -> Column:
    """Spans of the generous patterns with the text in front of them; they may overlap."""
    def of(kind: int) -> Column:
        return F.transform(_hits(text, *_PROPOSALS[kind]), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["hit"].alias("hit"),
            F.lower(m["before"]).alias("before")))

    return F.concat(*(of(k) for k in range(4)))


def _features(p: Column) -> list[Column]:
    hit, before = p["hit"], p["before"]
    groups = F.filter(F.split(hit, "[^0-9]+"), lambda g: g != "")
    cue = F.lit(False)
    for kind, words in enumerate(_CUES):
        cue = cue | ((p["kind"] == kind) & before.rlike(rf"\b(?:{words})"))

    def count(characters: str) -> Column:
        return F.length(hit) - F.length(F.regexp_replace(hit, characters, ""))

    columns = [p["kind"], count("[0-9]"), F.length(hit), F.size(groups),
               F.coalesce(F.array_max(F.transform(groups, lambda g: F.length(g))), F.lit(0)),
               count("-"), count(r"\."), count(r"[()\[\]]"), count(" "), count(":"), cue,
               before.rlike(r"\b(?:order|isbn|version|page|item|part|no|serial|ref|score|total|time|at|on|in)[.: #]*$"),
               hit.rlike(r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)?[0-9]{2})\b"),
               hit.rlike(r"(?i)[ (\[]dot[ )\]]|[)\]] ?[\w-]+\.\w")]
    return [c.cast("double").alias(n) for c, n in zip(columns, _FEATURES)]


# Made-up training examples: (kind, personal, text). Each # becomes a digit, each ~ a short name.
_EXAMPLES = (
    (0, 1, "mail ~ (at) ~ (dot) com"), (0, 1, "write to ~.~ [at] ~ [dot] org please"), (0, 1, "~ at ~ dot net"),
    (0, 1, "contact ~_~ (at) ~.com today"), (0, 1, "reach ~## at ~ dot ~ dot edu"), (0, 1, "~-~ [at] ~.info"),
    (0, 1, "~ (at) ~ (dot) org"), (0, 1, "~ [at] ~ [dot] de"), (0, 1, "~.~ (at) ~ (dot) net"),
    (0, 0, "they look at one dot after another"), (0, 0, "the pen stops at each dot on paper"), (0, 0, "~ (at) noon. ~ left"),
    (0, 0, "stay [at] home. then ~"), (0, 0, "price (at) ##.## each"), (0, 0, "sold (at) ### dot two"),
    (1, 1, "host 2001:db8:##:#a:b#:##:#f:#1"), (1, 1, "server fe80:###:#b:c#:##d#:#"), (1, 1, "from 2a0#:##:###:#c::#"),
    (1, 0, "at ##:##:##"), (1, 0, "time ##:##:## and"), (1, 0, "ratio #:#:#"), (1, 0, "lasted #:##:##"), (1, 0, "verse #:##:#"),
    (2, 1, "card ####-####-####-####"), (2, 1, "visa #### #### #### ####"), (2, 1, "credit card ####.####.####.####"),
    (2, 1, "paid with #### / #### / #### / ####"), (2, 1, "my debit card: ####-####-####-###"),
    (2, 0, "serial ####-####-####-####"), (2, 0, "years 19## 19## 20## 20##"), (2, 0, "ref ####.####.####.#"),
    (2, 0, "~ had #### #### #### ## of them"), (2, 0, "part ####/####/####/##"),
    (3, 1, "call (###) ###-####"), (3, 1, "tel ###-###-####"), (3, 1, "phone: ### ### ####"), (3, 1, "mobile 0### ######"),
    (3, 1, "(###) ###-#### ~"), (3, 1, "fax ###.###.####"), (3, 1, "ring 0##/#######"), (3, 1, "dial ####-######"),
    (3, 0, "on 20##-0#-1#"), (3, 0, "order ########"), (3, 0, "isbn 978-#-##-######-#"), (3, 0, "total ####.####"),
    (3, 0, "pages ####-####"), (3, 0, "version ##.##.####"), (3, 0, "~ ##########"), (3, 0, "score ## - ## - ##"),
    (3, 0, "from 1#.0#.20## on"), (3, 0, "serial ####-####-####"), (3, 0, "~ #### #### ~"), (3, 0, "item ###-#######"),
)


def _examples(spark: SparkSession, copies: int) -> DataFrame:
    """Labelled example texts with digits and names filled in by a hash."""
    rows = F.array(*(F.struct(F.lit(k).alias("wanted"), F.lit(y).alias("label"), F.lit(t).alias("form")) for k, y, t in _EXAMPLES))
    filled = F.array_join(F.transform(F.split("form", ""), lambda c, i: F.when(
        c == "#", (F.pmod(F.xxhash64("id", "form", i), F.lit(9)) + 1).cast("string")).when(
        c == "~", F.translate(F.substring(F.hex(F.xxhash64("id", i, "form")), F.lit(1), F.pmod(F.xxhash64(i, "id"), F.lit(8)).cast("int") + 2),
                                "0123456789", "aeioulmnrs")).otherwise(c)), "")
    return (spark.range(copies).select("id", F.explode(rows).alias("r")).select("id", "r.*")
            .select("id", "wanted", "label", F.concat(F.lit("so "), filled, F.lit(" so")).alias("text")))


@dataclass
class SpanJudge:
    """Boosted trees as a function of feature columns, and the score each kind has to reach."""

    score: Callable[[Column], Column]
    thresholds: tuple[float, ...]

    def accepted(self, proposals: Column) -> Column:
        """The proposals that reach their kind's threshold."""
        needed = F.array(*(F.lit(t) for t in self.thresholds))
        # The features are worked out once for each proposal, before the trees read them.
        judged = F.transform(proposals, lambda p: F.struct(p["start"], p["end"], *_features(p)))
        return F.filter(judged, lambda j: self.score(j) >= F.get(needed, j["kind"].cast("int")))


def fit_span_judge(spark: SparkSession, precision: float = 0.98, copies: int = 60, trees: int = 8) -> SpanJudge:
    """Fit the trees on the examples; a fifth of these sets each kind's threshold.

    ``precision`` of the held-out proposals of a kind that reach its threshold are
    personal; the threshold lies halfway to the next lower score.
    """
    rows = (_examples(spark, copies).select("id", "wanted", "label", F.explode(_proposals(F.col("text"))).alias("p"))
            .where("p.kind = wanted").select("id", "label", *_features(F.col("p"))))
    table = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(rows).coalesce(1).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=7).fit(table.where("id % 5 != 0"))

    def tree(node, features: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[_FEATURES[split.featureIndex()]] <= float(split.threshold()),
                      tree(node.leftChild(), features)).otherwise(tree(node.rightChild(), features))

    roots = [(float(w), t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees)]

    def score(features: Column) -> Column:
        return sum((tree(root, features) * weight for weight, root in roots), F.lit(0.0))

    held = (model.transform(table.where("id % 5 = 0"))
            .select("kind", "label", (vector_to_array("rawPrediction")[1] / 2).alias("score")).collect())
    table.unpersist()
    thresholds = []
    for kind in range(4):
        ranked = sorted(((r["score"], r["label"]) for r in held if r["kind"] == kind), reverse=True)
        right, best = 0, float("inf")
        for n, (value, label) in enumerate(ranked, 1):
            right += label
            if right >= precision * n and (n == len(ranked) or ranked[n][0] < value):
                best = (value + (ranked[n][0] if n < len(ranked) else value)) / 2
        thresholds.append(best)
    return SpanJudge(score, tuple(thresholds))


def find_personal_data(docs: DataFrame, judge: SpanJudge, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: structs of kind (see ``KINDS``), start and end.

    Positions are code points, the end exclusive. ``spans`` holds the exact rules' spans
    and the accepted proposals that touch none of them, sorted by kind and start. Null
    and empty texts have none. Existing columns named like the new ones are replaced.
    """
    found = docs.withColumn("base_spans", _base_spans(F.coalesce(docs[text], F.lit(""))))
    more = judge.accepted(_proposals(F.coalesce(F.col(text), F.lit(""))))
    free = F.filter(more, lambda p: ~F.exists("base_spans", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"])))
    added = F.transform(free, lambda p: F.struct(p["kind"].cast("int"), p["start"], p["end"])).cast(_SPAN)
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", added)))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of :func:`find_personal_data` by its kind, as in ``<email>``."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    source = F.col(text)

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(source, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        return F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["out"], F.array(gap, F.get(names, s["kind"]))).alias("out")))

    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    whole = F.aggregate(by_start, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out")), step,
                        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(source, (acc["at"] + 1).cast("int"), F.length(source))))
    return found.withColumn(text, F.when(F.size("spans") > 0, whole).otherwise(source))
