"""Secret scans: find strings that may be credentials, and drop the false alarms with a random forest.

Every long run of token characters that mixes letters and digits is a
candidate, and so is every value that is assigned to a credential's name, however
short. Checksums, placeholders, identifiers and long names look the same to a pattern, so
a forest trained on labelled findings decides by the candidate's length and
character transitions, how much of it is dictionary words, its path and the
words around it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-.]{16,}={0,2}")
#: A value given to a name such as ``db_password`` or ``apiKey``, by ``=``, ``:`` or ``=>``; after a mere space it must hold a digit.
_ASSIGNED = re.compile(
    r"""(?:passw(?:or)?d|passphrase|pwd|secret|bearer|token|credentials?|api_?-?key|access_?-?key|private_?-?key)[\w\-]{0,40}["']?
        (?:[ \t]{0,8}(?:=>|[=:])[ \t]{0,8}|[ ](?=[^\s\d]{0,64}\d))
        (?:"([^"\s]{6,})|'([^'\s]{6,})|([^\s"'<>(){}\[\],;][^\s"'<>,;]{5,}))""",
    re.I | re.X,
)
_AROUND = 60
_WORD = re.compile(r"[a-z]+")

#: Words that stand near credentials, and words that stand near strings that only look like them.
SECRET_WORDS = frozenset(
    "access api apikey auth authorization bearer client credential credentials key login pass passwd password private "
    "pwd secret session signing token".split()
)
HARMLESS_WORDS = frozenset(
    "asset blob build checksum class commit digest docs document etag example file fixes hash href id image integrity "
    "md5 merge message module object page path placeholder ref release request revision sha sha1 sha256 trace url uuid "
    "version".split()
)
HARMLESS_PATHS = frozenset("changelog docs example examples fixtures lock node_modules sample test testdata tests vendor".split())


def read_dictionary(path: str) -> frozenset[str]:
    """The words of four letters and more among the pieces of a rank file (a piece in base 64 and its rank per line)."""
    with open(path, "rb") as file:
        pieces = (base64.b64decode(line.split()[0]) for line in file if line.strip())
        words = (p[1:].decode("ascii", "ignore").lower() for p in pieces if p.startswith(b" ") and p[1:].isalpha())
        return frozenset(w for w in words if len(w) >= 4)


def _coverage(candidate: str, dictionary: frozenset[str]) -> float:
    """The part of the characters that dictionary words cover, longest words first from the left."""
    covered = 0
    for run in _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", candidate).lower()):
        at = 0
        while at <= len(run) - 4:
            length = next((n for n in range(min(len(run) - at, 16), 3, -1) if run[at:at + n] in dictionary), 0)
            covered += length
            at += length or 1
    return covered / len(candidate)


def _kind(char: str) -> str:
    return "9" if char.isdigit() else "a" if char.islower() else "A" if char.isupper() else "-"


def features(candidate: str, before: str, after: str, path: str | None, dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate: numbers from it, the text before and after, and the document's path."""
    kinds = "".join(map(_kind, candidate))
    pairs = max(len(kinds) - 1, 1)
    near, last = _WORD.findall(before.lower())[-4:], _WORD.findall(before.lower())[-1:]
    near += _WORD.findall(after.lower())[:2]
    places = set(_WORD.findall((path or "").lower()))
    return [
        float(len(candidate)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / pairs,
        sum({a, b} == {"a", "A"} for a, b in zip(kinds, kinds[1:])) / pairs,
        sum(a == b for a, b in zip(candidate, candidate[1:])) / pairs,
        kinds.count("9") / len(kinds),
        kinds.count("A") / len(kinds),
        kinds.count("-") / len(kinds),
        float(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", candidate) is not None),
        len(set(candidate)) / len(kinds),
        _coverage(candidate, dictionary),
        float(len(places & HARMLESS_PATHS)),
        float(sum(w in SECRET_WORDS for w in near)),
        float(sum(w in HARMLESS_WORDS for w in near)),
        float(any(w in SECRET_WORDS for w in last)),
        float(re.search(r"[=:]\s*[\"']?$", before) is not None),
    ]


def candidates(text: str | None) -> Iterator[tuple[int, str]]:
    """Start and value of each candidate, in the order of the text.

    Candidates are runs of 16 or more token characters with both a letter and a
    digit, and values of six characters or more that a credential's name is given.
    Where the two overlap, the assigned value counts.
    """
    assigned = [(m.start(m.lastindex), m[m.lastindex].rstrip(".")) for m in _ASSIGNED.finditer(text or "")]
    runs = ((m.start(), m[0].rstrip(".")) for m in _CANDIDATE.finditer(text or ""))
    k = 0
    for start, value in runs:
        if len(value) < 16 or not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
            continue
        while k < len(assigned) and assigned[k][0] + len(assigned[k][1]) <= start:
            yield assigned[k]
            k += 1
        if k == len(assigned) or start + len(value) <= assigned[k][0]:
            yield start, value
    yield from assigned[k:]


def invented_findings(count: int, seed: int = 1) -> list[tuple[str, str, str, str, float]]:
    """Labelled findings to train on: candidate, text before, text after, path, and 1 for a secret.

    All values are made up at random; none is a real credential.
    """
    draw = Random(seed)
    hexa, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    text = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    names = "user account payment service image profile controller default handler widget config report order".split()
    prose = ["of the ", "see ", "and then ", "was in ", "Der ", "pour la ", "los ", ""]
    found = []
    for k in range(count):
        secret = k % 2 == 0
        path = draw.choice(("src/app.py", "config/prod.env", "deploy.yaml", "notes.txt", "web", "crawl", "")) if draw.random() < 0.8 else (
            draw.choice(("tests/test_api.py", "docs/readme.md", "package-lock.json"))
        )
        if secret:
            value = draw.choice((
                text(hexa, draw.choice((32, 40, 64))), text(mixed, draw.randint(20, 64)), text(mixed + "+/", 40),
                "AKIA" + text(mixed[:26] + "0123456789", 16), "ghp_" + text(mixed, 36), "sk_live_" + text(mixed, 24),
                text(hexa.upper(), 40), text(mixed + "!@#$%^&*?", draw.randint(8, 20)), draw.choice(names).title() + text("0123456789", 2) + draw.choice("!?#$") + text(mixed, 4),
            ))
            word = draw.choice(("token", "secret", "password", "api_key", "API_KEY", "TOKEN", "auth_token", "client_secret", "private_key"))
            before = word + draw.choice((' = "', "=", ": ", ' = \'', '": "'))
            before = draw.choice((before, before, before, "Authorization: Bearer ", "login with password "))
        else:
            value, before = draw.choice((
                (text(hexa, 40), draw.choice(("commit ", "merge of revision ", "fixes "))),
                (text(hexa, 64), draw.choice(("sha256:", "digest: ", "checksum = "))),
                (text(hexa, 32), draw.choice(("md5 ", "etag: \"", "trace id "))),
                ("-".join(text(hexa, n) for n in (8, 4, 4, 4, 12)), draw.choice(("request id ", "uuid: ", "object "))),
                ("".join(w.title() for w in draw.sample(names, 3)) + str(draw.randint(1, 99)), draw.choice(("class ", "call ", "the "))),
                ("/".join(draw.sample(names, 3)) + f"/{draw.randint(1, 9999)}.html", draw.choice(("see ", "href=\"", "path: "))),
                ("_".join(draw.sample(names, 3)) + f"_{draw.randint(1, 99)}", draw.choice(("set ", "key = ", "in "))),
                (draw.choice(("required", "undefined", "********", "<hidden>", "changeme", "xxxxxxxx", "${TOKEN}", "optional", "process.env.TOKEN")),
                 draw.choice(("password: ", "token = ", "secret: "))),
                (".".join(draw.sample(names, 2)) + "()", draw.choice(("password = ", "token = "))),
                ("your-" + draw.choice(("token", "secret")) + "-here-" + "1234567890", "api_key = "),
                (f"{draw.randint(1, 31)}-{draw.choice(names)}-2026-{text('0123456789', 8)}", "file "),
                (f"{draw.choice(names)}.{text('0123456789', 2)}.mail{draw.randint(1, 9)}.example.com", "from "),
            ))
        found.append((value, draw.choice(prose) + before, draw.choice(('" ', "\n", " and ", "")), path, float(secret)))
    return found


def train(
    spark: SparkSession, findings: list[tuple[str, str, str, str, float]], dictionary: frozenset[str], trees: int = 40, seed: int = 1
) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings; see ``invented_findings`` for their form."""
    rows = [(features(value, before, after, path, dictionary), label) for value, before, after, path, label in findings]
    table = spark.createDataFrame(rows, "f array<double>, label double").select(array_to_vector("f").alias("features"), "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed).fit(table)


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, dictionary: frozenset[str]) -> DataFrame:
    """One row per candidate of the whole texts of ``docs`` (``doc_id``, ``source``, ``text``), false alarms included.

    ``start`` and ``n_chars`` (code points) locate it; ``digest`` tells equal
    values apart without showing them; ``probability`` and ``is_secret`` are the
    forest's. ``source`` serves as the path and may be NULL. Texts that are NULL
    or hold no candidate give no row. ``doc_id`` is passed on as it is, NULL too;
    repeated rows give repeated findings, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, n_chars long, value string, f array<double>"
    types = [to_arrow_type(docs.schema["doc_id"].dataType), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, start, len(value), value, features(
                    value, text[max(0, start - _AROUND):start], text[start + len(value):start + len(value) + _AROUND], path, shared.value
                ))
                for doc, path, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "source", "text")))
                for start, value in candidates(text)
            ]
            made = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(made, names=["doc_id", "start", "n_chars", "value", "f"])

    found = docs.select("doc_id", "source", "text").mapInArrow(scan, columns)
    scored = model.transform(found.withColumn("features", array_to_vector("f")))
    return scored.select(
        "doc_id", "start", "n_chars", F.sha2("value", 256).alias("digest"),
        vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_secret"),
    )
