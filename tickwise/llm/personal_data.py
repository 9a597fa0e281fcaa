r"""Finding personal data in texts.

Four kinds have a fixed form and are always reported: ``email``, ``ip`` (parts up to 255),
``card`` (14 to 19 digits that pass the Luhn check) and ``phone`` (international numbers). The
kinds in ``LOOSE`` have no form that is certain. For them several labelers vote on each
candidate: its exact shape, word lists, the words before it, and what it touches.
Expectation-maximisation over the votes of the whole corpus estimates how far each labeler can
be trusted, and a logistic model of votes and shape, trained on the resulting beliefs, decides.

Votes and shapes have few possible values, so the corpus is summed up exactly by how often
each combination occurs.

Defined results: a null or empty text has no spans. Offsets count code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import store

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: Kinds that the labelers decide: a wide pattern, an exact shape, listed parts and words before.
LOOSE = {
    "secret": (
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{24,}",
        r"sk-|pk-|ghp_|gho_|xox[bp]-|AKIA|AIza|eyJ",
        r"token|secret|key|password|passwd|auth|bearer|credential",
    ),
    "iban": (
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?",
        r"AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE",
        r"iban|account|bank|konto|compte|cuenta",
    ),
    "local_phone": (
        r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}",
        r"\(?(?:212|213|305|312|404|415|512|555|617|646|702|713|718|800|818|888|917)",
        r"phone|tel|call|fax|mobile|cell|contact",
    ),
    "national_id": (
        r"(?<![0-9.-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9-])",
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        r"(?!000|666|9)[0-7]",
        r"ssn|social security|national id|tax id|identity",
    ),
    "written_email": (
        r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40} ?[\[(]?\b(?:at|AT)\b[\])]? ?[A-Za-z0-9-]{2,40} ?[\[(]?\b(?:dot|DOT)\b[\])]? ?[A-Za-z]{2,10}",
        r".*[\[(](?:at|AT)[\])].*[\[(](?:dot|DOT)[\])].*",
        r".*(?:com|org|net|edu|de|fr|es|uk|io)\Z",
        r"mail|contact|write|reach|address",
    ),
}
_RULES = {k: (re.compile(p), re.compile(f"(?:{s})\\Z"), re.compile(g), re.compile(c, re.IGNORECASE)) for k, (p, s, g, c) in LOOSE.items()}
#: Every kind, in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", *LOOSE]


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the kinds with a fixed form. A match that fails its check is dropped as a whole."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                spans.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                spans.append((*m.span(), "card"))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_candidates(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, pattern) of possible spans apart from those ``taken``. The pattern holds
    each labeler's vote (``+``, ``-`` or ``0`` for none) and a class of length."""
    out, digits, covered = [], _DIGIT.search(text), bytearray(len(text))
    for start, end, _ in taken:
        covered[start:end] = b"\1" * (end - start)
    for kind, (wide, shape, listed, words) in _RULES.items():
        if not digits and kind != "written_email" or kind == "written_email" and "dot" not in text and "DOT" not in text:
            continue
        for m in wide.finditer(text):
            start, end = m.span()
            if covered.find(1, start, end) >= 0:
                continue
            covered[start:end] = b"\1" * (end - start)
            before, touched = text[max(0, start - 30) : start], text[max(0, start - 1) : start] + text[end : end + 1]
            votes = (
                "+" if shape.match(m[0]) else "-",
                "+" if listed.match(m[0]) else "0",
                "+" if words.search(before) else "0",
                "-" if any(c in "/&=#%_" for c in touched) else "0",
            )
            out.append((start, end, kind, "".join(votes) + str(min(9, (end - start) // 8))))
    return out


_SPANS = "array<struct<start:int,end:int,kind:string,pattern:string>>"


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` with the array ``fixed`` of certain spans and the array ``loose`` of candidates."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("pattern", pa.string())]))
        for batch in batches:
            fixed, loose = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = fixed_spans(text)
                fixed.append([{"start": a, "end": b, "kind": k, "pattern": ""} for a, b, k in spans])
                loose.append([{"start": a, "end": b, "kind": k, "pattern": p} for a, b, k, p in loose_candidates(text, spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fixed, fields), pa.array(loose, fields)], ["doc_id", "fixed", "loose"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(find, f"doc_id long, fixed {_SPANS}, loose {_SPANS}")


def beliefs(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that a candidate of each vote pattern is real, by expectation-maximisation.

    Each labeler is taken to vote by chance, with rates that depend only on whether the
    candidate is real. It starts from the share of votes in favour."""
    votes = np.array([["-0+".index(v) for v in p[:4]] for p in patterns])
    belief = np.clip(0.5 + (votes - 1).sum(1) / 5, 0.05, 0.95)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for real, weight in ((1, belief * counts), (-1, (1 - belief) * counts)):
            odds += real * np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in votes.T:
                rate = (np.bincount(labeler, weight, 3) + 0.5) / (weight.sum() + 1.5)
                odds += real * np.log(rate[labeler])
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def accepted_patterns(patterns: list[str], counts: np.ndarray) -> list[str]:
    """The patterns of one kind that the final model takes for real."""
    belief = beliefs(patterns, counts)
    inputs = np.array([[1.0, *("-0+".index(v) - 1 for v in p[:4]), int(p[4]) / 9] for p in patterns])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton's method, with a small penalty
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (belief - chance)) - 0.1 * weights
        bend = (inputs.T * (counts * chance * (1 - chance))) @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return [p for p, value in zip(patterns, inputs @ weights) if value >= 0]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fixed`` (the certain spans) and ``spans`` (these and the accepted others), as arrays
    of ``start``, ``end``, ``kind``, sorted by start and then kind."""
    found = store(scan(docs, id_column, text_column), "personal-data")
    votes = found.select(F.explode("loose").alias("c")).groupBy("c.kind", "c.pattern").count().toPandas()
    accepted = [f"{kind} {p}" for kind, rows in votes.sort_values("pattern").groupby("kind")
                for p in accepted_patterns(rows["pattern"].tolist(), rows["count"].to_numpy(float))]

    def listed(spans: Column) -> Column:
        order = F.array(*map(F.lit, KINDS))
        keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"]))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    real = F.filter("loose", lambda c: F.concat_ws(" ", c["kind"], c["pattern"]).isin(accepted))
    return found.select("doc_id", listed(F.col("fixed")).alias("fixed"), listed(F.concat("fixed", real)).alias("spans"))
