"""Find credentials in texts, with a random forest that removes false findings.

Patterns list candidates: long runs of key characters with the word before them, and shorter values that
are assigned to a name like "password".  The forest judges each by its length, the changes between kinds of characters, how much of it is spelled like ordinary
words, its path-like parts and the neighbouring word.  It is trained on labelled findings.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A value: a long run of key characters, with what dots join to it as in web tokens.
KEY = r"A-Za-z0-9+/_\-"
VALUE = rf"(?<![{KEY}])(?:[A-Za-z0-9]{{1,19}}+\.)?+[{KEY}]{{20,}}+(?:\.[{KEY}]{{6,}}+){{0,4}}+={{0,2}}"
# A candidate: its neighbour (a key before "=" or ":", or the word before), then the value.  It may begin
# within a run, as in JSON or an address; a neighbour is too short to be a value itself.
NAME = r"""(?<![\w.$\-])[\w.$\-]{1,40}+["'`\])]{0,2}\s{0,3}(?:=>|[=:])\s{0,3}"""
WORD = rf"(?<![{KEY}])[{KEY}]{{0,19}}+[^{KEY}\s]{{0,20}}+\s{{1,3}}"
CANDIDATE = rf"""(?:{NAME}|{WORD})?["'`(\[]{{0,2}}{VALUE}"""
# Words of names that hold credentials, and of names that hold other long values.
SECRET_NAMES = "token|secret|passw|pwd|api_?key|access_?key|private|credential|auth|bearer"
OTHER_NAMES = "sha|md5|hash|commit|digest|checksum|uuid|guid|etag|revision|version|path|file|url|class|import"
# A shorter value counts only after a name that holds credentials.
SHORT_VALUE = r"""[^\s"'`,;()<>\[\]{}\\=]{8,80}+"""
SHORT_CANDIDATE = rf"""(?i:{SECRET_NAMES})[\w\-]{{0,20}}["'`\])]{{0,2}}\s{{0,3}}(?:=>|[=:])\s{{0,3}}["'`(\[]{{0,2}}(?![{KEY}]{{20}}){SHORT_VALUE}"""
# Two-letter groups that make up most of the words of European languages.
COMMON_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic "
    "ne ea ra ce li ch ll be ma si om ur ie ei un ge el la os ue qu ci ai eu et ion ent que sch ung"
).split()
FEATURES = ["length", "changes", "digits", "capitals", "kinds", "coverage", "path_parts", "secret_name", "other_name", "assigned"]
MASK = "[secret]"


def describe(findings: DataFrame) -> DataFrame:
    """The features of ``findings (neighbour string, value string)`` as columns."""
    value, name = F.col("value"), F.lower("neighbour")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")
    size = F.length(value).cast("double")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")) / size

    spelled = F.regexp_replace(F.lower(value), "|".join(sorted(COMMON_PAIRS, key=len, reverse=True)), "")
    return findings.withColumns(
        {
            "length": size,
            "changes": F.length(F.regexp_replace(shape, r"(.)\1*", "$1")) / size,
            "digits": share("[^0-9]"),
            "capitals": share("[^A-Z]"),
            "kinds": F.length(F.regexp_replace(F.lower(value), r"(.)(?=.*\1)", "")).cast("double"),
            "coverage": 1 - F.length(spelled) / size,
            "path_parts": F.length(F.regexp_replace(value, r"[^/_\-]", "")).cast("double"),
            "secret_name": name.rlike(SECRET_NAMES).cast("double"),
            "other_name": name.rlike(OTHER_NAMES).cast("double"),
            "assigned": name.rlike(r"[=:]").cast("double"),
        }
    )


class Examples:
    """Findings made up by rule from the usual formats of credentials and of what is mistaken for them."""

    NAMES = ("token = ", "TOKEN = ", "secret: ", "api_key=", "password = ", "access_key: ", "Bearer ", 'token":"', 'api_key": "')
    OTHERS = ("commit ", "sha256: ", "etag = ", "uuid=", "checksum ", "revision ", "digest: ", 'sha256":"', 'commit": "')
    PLAIN = ("the ", "see ", "in ", "file: ", "import ", "and ", "path = ", "")
    LOOSE = ("key ", "use ", "with ", "= ", "is ", "")
    SYLLABLES = "the ing ver con ent sch que ion ter men tra lich eau los per ati".split()
    LETTERS = "abcdefghijklmnopqrstuvwxyz"
    MIXED = LETTERS + LETTERS.upper() + "0123456789"

    def __init__(self, seed: int = 17):
        self.rng = random.Random(seed)
        # Per format: the label, what may stand before the value, and how a value is made.
        self.formats = {
            "hexadecimal key": (1, self.NAMES, lambda: self.drawn("0123456789abcdef", 32, 40, 64)),
            "upper-case key": (1, self.NAMES, lambda: self.drawn("0123456789ABCDEF", 32, 40)),
            "mixed key": (1, self.NAMES, lambda: self.drawn(self.MIXED + "+/", 24, 32, 40, 64)),
            "cloud key": (1, self.LOOSE, lambda: "AKIA" + self.drawn(self.MIXED[26:], 16)),
            "forge key": (1, self.LOOSE, lambda: "ghp_" + self.drawn(self.MIXED, 36)),
            "chat key": (1, self.LOOSE, lambda: f"xoxb-{self.drawn('0123456789', 12)}-{self.drawn(self.MIXED, 24)}"),
            "web token": (1, self.NAMES + self.LOOSE, lambda: f"eyJ{self.drawn(self.MIXED, 33)}.eyJ{self.drawn(self.MIXED, 40)}.{self.drawn(self.MIXED + '-_', 43)}"),
            "password": (1, self.NAMES[:5], lambda: self.drawn(self.MIXED, 8, 10, 12) + self.drawn("!#$%*?0123456789", 0, 1, 2)),
            "digest": (0, self.OTHERS, lambda: self.drawn("0123456789abcdef", 32, 40, 64)),
            "long word": (0, self.PLAIN, lambda: self.word(7, 12)),
            "capitalized word": (0, self.PLAIN, lambda: self.word(7, 12).capitalize()),
            "address": (0, ("https:", "http:", ""), lambda: "//" + "/".join(self.word(2, 4) for _ in range(4))),
            "path": (0, self.PLAIN, lambda: "/".join(self.word(2, 4) for _ in range(4))),
            "identifier": (0, self.PLAIN, lambda: self.rng.choice("_-").join(self.word(2, 4) for _ in range(4))),
            "module": (0, self.PLAIN, lambda: "_".join(self.word(2, 4) for _ in range(4)) + "." + self.word(2, 3)),
            "placeholder": (0, self.NAMES, lambda: f"your_{self.word(1, 3)}_{self.word(1, 3)}_here"),
            "word for a value": (0, self.NAMES[:5], lambda: self.word(3, 5)),
            "number": (0, self.PLAIN, lambda: self.drawn("0123456789", 20, 24)),
        }

    def drawn(self, letters: str, *lengths: int) -> str:
        return "".join(self.rng.choices(letters, k=self.rng.choice(lengths)))

    def word(self, least: int, most: int) -> str:
        return "".join(self.rng.choices(self.SYLLABLES, k=self.rng.randint(least, most)))

    def rows(self, count: int, formats: Iterable[str]) -> list[tuple[str, str, float]]:
        chosen = [self.formats[name] for name in formats]
        return [
            (self.rng.choice(before), value(), float(label)) for label, before, value in (chosen[i % len(chosen)] for i in range(count))
        ]


def example_findings(spark: SparkSession, rows: int = 6000, left_out: tuple[str, ...] = ()) -> DataFrame:
    """Labelled findings ``(neighbour, value, label)`` of all formats but those left out; none is a real credential."""
    made = Examples()
    return spark.createDataFrame(
        made.rows(rows, [name for name in made.formats if name not in left_out]), "neighbour string, value string, label double"
    )


def train_secret_forest(findings: DataFrame, trees: int = 30, depth: int = 8) -> RandomForestClassificationModel:
    """Fit the forest to ``findings (neighbour, value, label 0.0 or 1.0)``; other labels are left out."""
    rows = describe(findings.where("label in (0, 1) and value is not null").fillna("", ["neighbour"]))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17).fit(vectors.select("features", "label"))


def all_places(text: Column, value: Column) -> Column:
    """Where ``value`` stands in ``text``, counted in code points from 1."""
    before = F.split(text, F.concat(F.lit(r"\Q"), value, F.lit(r"\E")), -1)
    start = F.array(F.lit(1))
    ends = F.aggregate(
        before, start, lambda found, part: F.concat(found, F.array(F.element_at(found, -1) + F.length(part) + F.length(value)))
    )
    return F.transform(F.slice(ends, 2, F.size(before) - 1), lambda end: end - F.length(value))


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel, least_score: float = 0.5) -> DataFrame:
    """``(doc_id, start, length, neighbour, value, score)`` of each place where a credential stands.

    ``start`` counts code points from 1.  ``neighbour`` and ``score`` are those of the value's likeliest
    finding in the document, which may be at another place.  Null and empty texts hold none; rows that
    repeat are reported once, and rows with a null id count as one document; only ``doc_id`` and ``text``
    are read.
    """
    listed = F.concat(*(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for pattern in (CANDIDATE, SHORT_CANDIDATE)))
    candidates = docs.select("doc_id", "text", F.explode(F.array_distinct(listed)).alias("c"))
    value = F.coalesce(F.nullif(F.regexp_extract("c", rf"({VALUE})$", 1), F.lit("")), F.regexp_extract("c", rf"({SHORT_VALUE})$", 1))
    findings = (
        candidates.withColumn("value", value)
        .where("value <> ''")
        .select("doc_id", "text", F.expr("left(c, length(c) - length(value))").alias("neighbour"), "value")
    )
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(findings))
    scored = forest.transform(described).withColumn("score", vector_to_array("probability")[1])
    places = scored.where(F.col("score") >= least_score).select(
        "doc_id", F.explode(all_places(F.col("text"), F.col("value"))).alias("start"), "value", "neighbour", "score"
    )
    best = places.groupBy("doc_id", "start", "value").agg(F.max(F.struct("score", "neighbour")).alias("b"))
    return best.select("doc_id", "start", F.length("value").alias("length"), "b.neighbour", "value", "b.score")


def mask_secrets(docs: DataFrame, forest: RandomForestClassificationModel, least_score: float = 0.5) -> DataFrame:
    """``docs`` with every credential found replaced by ``[secret]``; all rows and columns are kept.

    What is found depends on the text alone, so values are joined by its hash and ids may be null or repeat.
    """
    found = scan_secrets(docs.select(F.xxhash64("text").alias("doc_id"), "text"), forest, least_score)
    # The rows are kept whole in one column, whatever their own columns are called.  Longer values go first,
    # as a shorter one may be part of them.
    longest_first = F.reverse(F.array_sort(F.collect_set(F.struct("length", "value"))))
    values = found.groupBy("doc_id").agg(longest_first["value"].alias("found"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.xxhash64("text").alias("doc_id"))
    masked = F.aggregate(
        F.coalesce("found", F.array().cast("array<string>")), F.col("row.text"), lambda text, v: F.replace(text, v, F.lit(MASK))
    )
    return rows.join(values, "doc_id", "left").select(F.col("row").withField("text", masked).alias("row")).select("row.*")
