"""Secret scan: finds strings that could be credentials and lets a random forest, trained
from labelled findings, throw out the look-alikes."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables import read_table

#: Characters of keys and tokens; a run of them with a digit, or in the shape of a cloud
#: access key, is a candidate from this length on.
RUN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.@-"
RUN = re.compile(r"[A-Za-z0-9+/_.@-]+={0,2}")
RUN_LENGTH = 12
RUN_SIGN = re.compile("[0-9]|AKIA")
#: Every value given to a name that speaks of credentials is a candidate too, whatever else
#: the name says: DB_PASSWORD_PROD, secret_key, authors.  The forest tells them apart.
GIVEN = re.compile("[:=]+>?")
NAME = re.compile(r"(?i)(pass|pwd|secret|token|key|credential|auth)[\w.-]*[\"'\])]{0,2}\s{0,3}$")
SCHEME = r"\s{0,3}(?:(?:bearer|basic)\s{1,3})?"
#: In quotes up to the closing one, else up to a space or to a comma or semicolon that ends it.
VALUE = re.compile(rf"(?i){SCHEME}(?:\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?((?:[^\s\"'<>,;]|[,;](?![\s\"'<>,;]|$|[\w.-]+\s?[:=]))+))")
NAMED = re.compile(rf"{NAME.pattern[:-1]}{GIVEN.pattern}{SCHEME}[\"']?$")
#: Characters before a sign or a value in which its name is read.
NAME_LENGTH = 64
LETTERS = re.compile("[^\\W\\d_]{3,}")
#: Characters before and after a finding in which neighbouring words are read.
AROUND = 40
PLACEHOLDER = "[SECRET]"


class Finding(NamedTuple):
    start: int
    end: int


def candidates(text: str) -> list[Finding]:
    """Strings that could be credentials, in order, none inside another."""
    found = []
    for sign in GIVEN.finditer(text):
        if NAME.search(text[max(0, sign.start() - NAME_LENGTH):sign.start()]) and (m := VALUE.match(text, sign.end())):
            found.append(Finding(*m.span(m.lastindex)))
    at = 0
    while sign := RUN_SIGN.search(text, at):
        run = RUN.match(text, at + len(text[at:sign.start()].rstrip(RUN_CHARS)))
        at = run.end()
        end = run.start() + len(run[0].rstrip(".-"))
        if end - run.start() >= RUN_LENGTH:
            found.append(Finding(run.start(), end))
    out = []
    for x in sorted(found, key=lambda x: (x.start, -x.end)):
        if not out or x.start >= out[-1].end:
            out.append(x)
    return out


def kind(c: str) -> str:
    """A character's class, for transitions: letters that are hexadecimal digits apart."""
    return "9" if c.isdigit() else "A" if c.isupper() else "h" if c in "abcdef" else "a" if c.isalpha() else c


def neighbours(text: str, found: Finding) -> list[str]:
    """Words and signs close by, and what the name says that the value is given to."""
    name = NAMED.search(text[max(0, found.start - NAME_LENGTH):found.start])
    named = [f"={name[1].lower()}", f"={re.match(r'[^\W_]+', name[0])[0].lower()}:"] if name else []
    around = text[max(0, found.start - AROUND):found.start], text[found.end:found.end + AROUND]
    return named + [side + w.lower() for side, part in zip("<>", around) for w in re.findall(r"\w+|[=:/\"@]", part)[-3 if side == "<" else 0:][:3]]


def tree(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int) -> tuple:
    """(feature, limit, tree up to the limit, tree above) or the share of label 1."""
    if not depth or len(y) < 4 or y.min() == y.max():
        return (float((y.sum() + 0.5) / (len(y) + 1)),)
    best = (np.inf,)
    for f in rng.choice(x.shape[1], max(2, round(x.shape[1] ** 0.5)), replace=False):
        limits = np.unique(np.quantile(x[:, f], np.linspace(0, 1, 18)))[:-1]
        for limit in limits:
            low = x[:, f] <= limit
            n, p, q = low.sum(), y[low].mean(), y[~low].mean()
            best = min(best, (n * p * (1 - p) + (len(y) - n) * q * (1 - q), f, limit))
    if len(best) == 1:
        return (float((y.sum() + 0.5) / (len(y) + 1)),)
    _, f, limit = best
    low = x[:, f] <= limit
    return f, limit, tree(x[low], y[low], rng, depth - 1), tree(x[~low], y[~low], rng, depth - 1)


def fall(node: tuple, x: np.ndarray) -> np.ndarray:
    if len(node) == 1:
        return np.full(len(x), node[0])
    low, out = x[:, node[0]] <= node[1], np.empty(len(x))
    out[low], out[~low] = fall(node[2], x[low]), fall(node[3], x[~low])
    return out


class SecretForest:
    """Judges candidates by length, character transitions, dictionary coverage, file
    path and neighbouring words."""

    def __init__(self):
        self.odds: dict[str, dict[str, float]] = {}
        self.trees: list[tuple] = []

    def _signs(self, text: str, found: Finding, path: str | None) -> dict[str, list[str]]:
        value = text[found.start:found.end]
        kinds = [kind(c) for c in value]
        return {"transition": [a + b for a, b in zip(kinds, kinds[1:])], "neighbour": neighbours(text, found),
                "path": re.findall(r"\w+", (path or "").lower())}

    def features(self, text: str, found: list[Finding], path: str | None) -> np.ndarray:
        """One row for each finding.  The dictionary is the text's own words."""
        words = Counter(LETTERS.findall(text.lower()))
        rows = []
        for x in found:
            value = text[x.start:x.end]
            own = Counter(LETTERS.findall(value.lower()))
            covered = sum(len(w) * n for w, n in own.items() if words[w] > n)
            signs = [[self.odds.get(k, {}).get(s, 0.0) for s in v] for k, v in self._signs(text, x, path).items()]
            kinds = [kind(c) for c in value]
            rows.append([len(value), covered / len(value), len(set(value)) / len(value),
                         sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
                         sum(c.isdigit() for c in value) / len(value),
                         *(sum(s) / max(1, len(s)) for s in signs), max([0.0, *signs[1]]), min([0.0, *signs[1]])])
        return np.array(rows, float)

    def fit(self, findings: list[tuple[str, int, int, str | None, int]], trees: int = 40, depth: int = 8,
            seed: int = 7) -> SecretForest:
        """``findings``: text, start, end, path of its file or None, and 1 for a secret.
        Half of them weigh words and transitions, the other half grow the trees."""
        signs = defaultdict(lambda: defaultdict(lambda: [1, 1]))
        for text, start, end, path, label in findings[::2]:
            for k, own in self._signs(text, Finding(start, end), path).items():
                for s in set(own):
                    signs[k][s][label] += 1
        self.odds = {k: {s: log(n[1] / n[0]) for s, n in v.items()} for k, v in signs.items()}
        rest = findings[1::2]
        x = np.concatenate([self.features(t, [Finding(a, b)], p) for t, a, b, p, _ in rest])
        y, rng = np.array([r[-1] for r in rest], float), np.random.default_rng(seed)
        picks = [rng.integers(0, len(y), len(y)) for _ in range(trees)]
        self.trees = [tree(x[i], y[i], rng, depth) for i in picks]
        return self

    def judge(self, text: str, path: str | None = None) -> list[tuple[int, int, float]]:
        """Start, end and probability of every candidate of a text."""
        found = candidates(text)
        if not found:
            return []
        x = self.features(text, found, path)
        return [(*f, p) for f, p in zip(found, np.mean([fall(t, x) for t in self.trees], axis=0).tolist())]


def starter_findings(n: int = 4000, seed: int = 7) -> list[tuple[str, int, int, str | None, int]]:
    """Made-up labelled findings in the known shapes of keys, tokens and passwords and of
    what is taken for them: addresses, card and phone numbers, checksums, versions,
    placeholders, names in code.  For a start where no reviewed findings exist yet."""
    rng = random.Random(seed)
    pick = lambda chars, a, b=0: "".join(rng.choices(chars, k=rng.randint(a, b or a)))
    hexa, digits, upper = "0123456789abcdef", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    mixed = upper + upper.lower() + digits
    syllables = ["ba", "con", "der", "en", "fi", "ler", "mo", "na", "or", "pre", "sta", "ti", "un", "ver", "wo"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    name = lambda: (rng.choice(["", "", "", "db_", "DB_", "my-", "app."])
                    + rng.choice(["password", "PASSWORD", "pwd", "passphrase", "secret", "secret_key", "access_key", "credentials", "auth", "auth_token"])
                    + rng.choice(["", "", "", "_PROD", "_2", "-old"]) + rng.choice(["=", "=", ": ", " = \"", "\": \""]))
    other = lambda: rng.choice(["key", "keys", "keyword", "keywords", "author", "authors", "token", "tokens", "passed", "passes", "passage"]) + rng.choice([": ", "=", " = ", "\": \""])
    secret = [
        lambda: (name(), "-".join(word() for _ in range(rng.randint(3, 5))), ""),
        lambda: (name(), f"{word().title()}{pick(digits, 1, 4)}{word()}{pick('!#%&*$', 1)}{pick(digits, 0, 2)}", ""),
        lambda: (name(), pick(mixed + "!#%", 6, 24), ""),
        lambda: ("", "AKIA" + pick(upper, 16), ""), lambda: ("key ", "AKIA" + pick(upper, 16), ""),
        lambda: (rng.choice(["password=", "passwd: ", "secret=", "PASSWORD = \""]), pick(hexa, 16, 24), ""),
        lambda: (rng.choice(["password=", "pass = '"]), pick(mixed + "!#%", 8, 20), ""),
        lambda: (rng.choice(["token = \"", "api_key: ", "token=", "\"secret\": \""]), pick(hexa, 32, 64), "\""),
        lambda: ("", rng.choice(["ghp_", "sk_live_", "xoxb-"]) + pick(mixed, 24, 40), ""),
        lambda: ("Authorization: Bearer ", pick(mixed + "+/", 40, 80), ""), lambda: ("", pick(mixed, 32, 44), "")]
    harmless = [
        lambda: (other(), word(), ""), lambda: (other(), word().title(), ""), lambda: (other(), pick(digits, 1, 5), ""),
        lambda: (other()[:-1] + "\"", " ".join(word() for _ in range(rng.randint(2, 12))), "\""),
        lambda: (name(), rng.choice(["None", "null", "true", "required", "getpass()", "os.environ[NAME]", "process.env.NAME", "${NAME}", "********"]), ""),
        lambda: ("", f"{word()}.{pick(digits, 2)}@mail{pick(digits, 1)}.example.com", ""), lambda: ("", pick(digits, 13, 19), ""),
        lambda: ("", ".".join(str(rng.randint(10, 255)) for _ in range(4)), ""),
        lambda: (rng.choice(["commit ", "sha256:", "md5 ", "checksum "]), pick(hexa, rng.choice([32, 40, 64])), ""),
        lambda: ("version ", f"{word()}-{pick(digits, 1)}.{pick(digits, 2)}.{pick(digits, 3)}", ""),
        lambda: ("", f"/{word()}/{word()}/{word()}{pick(digits, 1, 3)}.txt", ""), lambda: ("", f"{word()}_{word()}_{word()}{pick(digits, 1, 4)}", ""),
        lambda: (rng.choice(["password=", "token = \"", "api_key: "]), rng.choice(["changeme", "your_token_here", "xxxxxxxxxxxx", "example1234", "${SECRET_1}"]), ""),
        lambda: ("", "20" + pick(digits, 2) + "-01-" + pick(digits, 2) + "T10.30.00", ""), lambda: ("id ", f"{pick(hexa, 8)}-{pick(hexa, 4)}-4{pick(hexa, 3)}-a{pick(hexa, 3)}-{pick(hexa, 12)}", "")]
    out = []
    for i in range(n):
        label = i // 2 % 2
        before, value, after = rng.choice(secret if label else harmless)()
        lead = " ".join(word() for _ in range(rng.randint(0, 30)))
        head = f"{lead} {before}" if lead else before
        path = rng.choice([None, None, rng.choice(["src/config.py", "deploy/prod.env"]) if label or rng.random() < 0.3 else rng.choice(["docs/example.md", "tests/data.txt"])])
        out.append((f"{head}{value}{after} {' '.join(word() for _ in range(rng.randint(0, 30)))}", len(head), len(head) + len(value), path, label))
    return out


def find_secrets(docs: DataFrame, forest: SecretForest, least: float = 0.5, path: Column | None = None) -> DataFrame:
    """Secrets of every text: (doc_id, start, end, secret, score), places in characters.

    Findings scored under ``least`` are left out.  ``path`` is the file each text comes
    from, if known.  Null and empty texts have none; repeated rows are each reported."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    rows = docs.select("doc_id", "text", (F.lit(None) if path is None else path).cast("string").alias("path"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("doc_id"), []
            for i, (text, file) in enumerate(zip(batch.column("text"), batch.column("path"))):
                text = text.as_py() or ""
                out += [(i, a, b, text[a:b], p) for a, b, p in shared.value.judge(text, file.as_py()) if p >= least]
            at, *rest = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at, pa.int64())), *(pa.array(x, t) for x, t in zip(rest, (pa.int32(), pa.int32(), pa.string(), pa.float64())))],
                ["doc_id", "start", "end", "secret", "score"])

    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start int, end int, secret string, score double")


def without_secrets(docs: DataFrame, forest: SecretForest, least: float = 0.5) -> DataFrame:
    """``docs`` with a placeholder for each secret in its text; all rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def clean(text: str | None) -> str | None:
        for a, b, p in reversed(shared.value.judge(text) if text else []):
            text = text[:a] + PLACEHOLDER + text[b:] if p >= least else text
        return text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return docs.withColumn("text", cleaned(F.col("text")))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents, with their places and scores."""
    return find_secrets(read_table(spark, sf_dir, "documents"), SecretForest().fit(starter_findings()))
