"""Finding credentials in texts, with a random forest that removes false positives.

A pattern finds candidates: whatever follows a telling word such as "password",
passwords in URLs, keys with a known prefix, and long runs of letters and digits.
The forest, trained from labelled findings, tells secrets from digests, numbers,
names, paths and plain words by the candidate's length, its changes between kinds
of characters, how much of it is made of the corpus's frequent words, whether it is part of a path, and
the words around it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwatch.session import new_run_dir

# Beginnings of names that secrets are given to ("author" and "authority" are none).
NAMES = r"(?=[ABCKLPSTabcklpst])(?i:key|token|secret|passw|passphrase|passcode|pwd|auth(?!ors?\b|ority)|bearer|credential|login)"

# Such a name with what joins it to its value: a sign as in code and tables, or only a space as in "the password is".
LEAD = (NAMES + r"(?:\w{0,20}[\"'`\])]{0,2}\s{0,3}[:=>|]{1,3}\*{0,2}\s{0,3}|\w{0,4}\s{1,3}(?i:(?:is|was):?\s{1,3})?)"
        r"(?i:(?:basic|bearer|token)\s)?[\"'`]?")

# Characters that no text may hold; they mark where a value begins and where candidates begin and end.
VALUE_MARK, EDGE = "\ufdd0", "\ufdd1"

# A value of any length and signs: up to the closing quote, else up to a space, the next parameter or a closing tag.
# A URL or another name with a value is looked into instead.
VALUE = (r"(?![A-Za-z][A-Za-z0-9+.-]{1,15}://|[\w.-]{0,20}" + NAMES + r"\w{0,20}\s{0,3}[:=])"
         rf"(?:(?<=\"{VALUE_MARK})[^\r\n]+?(?<!\\)(?=\")|(?<='{VALUE_MARK})[^\r\n]+?(?<!\\)(?=')|(?<=`{VALUE_MARK})[^\r\n]+?(?=`)"
         r"|[^\s\"'`:=>|]\S*?(?=[,;.)\]}>\"'`]{0,8}(?:\s|\z|[&;,][\w.-]+=|</)))")

PREFIXES = r"(?:AKIA|ASIA|AIza|ya29\.|eyJ|gh[opsru]_|github_pat_|glpat-|xox[a-z]-|sk-|[prs]k_(?:live|test)_|npm_|hf_|SG\.)"

CANDIDATE = "|".join([
    rf"(?<=[:{VALUE_MARK}])(?<=://[^\s/@:]{{0,64}}:{VALUE_MARK}?)[^\s/]+(?=@)",
    rf"(?<={VALUE_MARK})" + VALUE,
    r"(?<![A-Za-z0-9])" + PREFIXES + r"[\w.+/=-]*[\w=]",
    rf"(?<![A-Za-z0-9+/_-])(?=[+/_-]{{0,8}}[A-Za-z0-9])[A-Za-z0-9+/_-]{{16,}}(?:={{1,2}}(?![\w{VALUE_MARK}]))?",
])

# Characters of text on either side that are looked at.
AROUND = 40

# Words of the dictionary: the most frequent ones of the corpus, few enough for every task to hold.
DICTIONARY_WORDS = 5000

# Words before a secret, and words before what only looks like one.
TELLING = LEAD + "$"
PASSWORD = r"(?i)(passw|passphrase|passcode|pwd)\w*\W{0,6}((is|was)\W{1,3})?$"
HARMLESS = r"(?i)(commit|sha-?\d*|md5|digest|checksum|hash|revision|uuid|id|order|card|phone|number|build|version|file|see)\W{0,6}$"


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, nth, before, candidate, after) for every match of the pattern in every whole text."""
    marked = F.regexp_replace(F.regexp_replace(text_col, LEAD, "$0" + VALUE_MARK), CANDIDATE, f"{EDGE}$0{EDGE}")
    # Every second piece is a candidate.
    pieces = docs.select(F.col(id_col).alias("id"), F.split(marked, EDGE).alias("pieces"))

    def piece(k: Column) -> Column:
        return F.coalesce(F.when(k >= 0, F.get("pieces", k)), F.lit(""))

    def plain(text: Column) -> Column:
        return F.replace(text, F.lit(VALUE_MARK), F.lit(""))

    found = F.filter(F.transform("pieces", lambda x, k: F.when(k % 2 == 1, F.struct(
        F.right(plain(F.concat(piece(k - 2), piece(k - 1))), F.lit(AROUND)).alias("before"), plain(x).alias("candidate"),
        F.left(plain(F.concat(piece(k + 1), piece(k + 2))), F.lit(AROUND)).alias("after")))), lambda x: x.isNotNull())
    # An outer explode, since a filter on the pieces would match the pattern a second time.
    return pieces.select("id", F.posexplode_outer(found).alias("nth", "found")).where("found IS NOT NULL").select("id", "nth", "found.*")


def common_words(docs: DataFrame, *, text_col: str = "text", most: int = DICTIONARY_WORDS) -> list[str]:
    """The words of four letters or more that the most texts hold, in lower case; names, placeholders and paths are made of them."""
    held = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit("[a-z]{4,}"), F.lit(0)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def features(dictionary: Sequence[str]) -> dict[str, Column]:
    """The forest's inputs, from the columns ``before``, ``candidate`` and ``after``."""
    size = F.length("candidate")
    # The words that a name such as "backupServer_list" is put together from.
    parts = F.regexp_extract_all("candidate", F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}"), F.lit(0))
    known = F.filter(parts, lambda w: F.lower(w).isin(*dictionary))

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / size

    return {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "letter_digit_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "upper": share("[A-Z]"),
        "beyond_hex": share("[G-Zg-z]"),
        "joints": share("[-_/]"),
        "dictionary": F.length(F.array_join(known, "")) / size,
        "other_signs": share(r"[^A-Za-z0-9+/_\s-]"),
        "calls": share(r"[(){}\[\]<>$]"),
        "spaces": share(r"\s"),
        "wordlike": 1 - F.length(F.regexp_replace("candidate", "[A-Z]?[a-z]{3,}", "")) / size,
        "consonants": 1 - F.length(F.regexp_replace("candidate", "(?i)[b-df-hj-np-tv-xz]{4,}", "")) / size,
        "prefixed": F.col("candidate").rlike("^" + PREFIXES).cast("double"),
        "url_login": (F.col("before").rlike(r"://[^\s/@:]*:$") & F.col("after").startswith("@")).cast("double"),
        "password": F.col("before").rlike(PASSWORD).cast("double"),
        "in_path": (F.col("before").rlike(r"([/\\.]|://\S*)$") | F.col("candidate").rlike("/.*/") | F.col("after").rlike(r"^[/\\.]\w")).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s?[\"']?$").cast("double"),
        "telling": F.col("before").rlike(TELLING).cast("double"),
        "harmless": F.col("before").rlike(HARMLESS).cast("double"),
    }


@dataclass(frozen=True)
class Detector:
    """A trained forest and the dictionary that its inputs rest on."""

    forest: PipelineModel
    dictionary: tuple[str, ...]


def train(labelled: DataFrame, dictionary: Sequence[str], *, trees: int = 40, depth: int = 7) -> Detector:
    """A forest from rows (before, candidate, after, label), where label 1 marks a secret and 0 a false positive.

    ``dictionary`` holds words in lower case, see ``common_words``. Rows with a NULL or an empty candidate are left out.
    """
    inputs = features(dictionary)
    rows = labelled.where("candidate <> '' AND label IN (0, 1)").fillna("", ["before", "after"])
    rows = rows.select(*[c.alias(n) for n, c in inputs.items()], F.col("label").cast("double"))
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="inputs")
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    # A fitted forest refers to the session through its training summary and then can't always be sent to tasks; a loaded one has none.
    path = new_run_dir(labelled.sparkSession, "secret-forest")
    PipelineModel([assembler, forest.fit(assembler.transform(rows))]).save(path)
    return Detector(PipelineModel.load(path), tuple(dictionary))


def find_secrets(docs: DataFrame, detector: Detector, *, id_col: str = "doc_id", text_col: str = "text",
                 least: float = 0.5) -> DataFrame:
    """One row per secret: ``nth`` candidate of its document, the ``secret`` and its ``probability`` (at least ``least``).

    A NULL or empty text has none. Repeated rows have their findings each.
    """
    rows = candidates(docs, id_col, text_col)
    scored = detector.forest.transform(rows.select("*", *[c.alias(n) for n, c in features(detector.dictionary).items()]))
    return scored.select(F.col("id").alias(id_col), "nth", F.col("candidate").alias("secret"),
                         F.get(vector_to_array("probability"), F.lit(1)).alias("probability")).where(F.col("probability") >= least)
