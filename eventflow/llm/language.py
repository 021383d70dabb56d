"""Language of a text by cross-parsing entropy.

A suffix automaton of labelled text per language cuts a text into phrases,
each the longest match in that language's text from where the last one ended.
Text in the same language needs the fewest phrases, each weighted with the
bits that name a place in the labelled text.

Automata become plain tables, so numpy advances thousands of stretches of
text through all languages at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled documents and characters that one language's automaton is made of.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 200, 24_000
#: Most different characters that automata tell apart; the rarest share one class.
CLASSES = 64
#: A text is parsed in stretches of this many characters, side by side; each
#: cut adds at most one phrase.
STRETCH = 512
_AT_ONCE = 1 << 21  # characters
LETTERS = np.array([chr(code).isalpha() for code in range(0x110000)])
UNDETERMINED = "und"

RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("phrase_chars", T.DoubleType())])
_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("phrase_chars", pa.float64())])


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[at] + 1 != length[target]:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return moves


@dataclass
class LanguageModel:
    """Parsing tables of several languages.

    ``table[state + class]`` is twice the next state, plus one where a phrase
    ends; states are multiples of CLASSES and ``roots`` has each language's.
    """

    names: list[str]
    classes: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    @classmethod
    def train(cls, samples: dict[str, str]) -> LanguageModel:
        """From labelled text per language."""
        names = sorted(samples)
        texts = {name: _codes(samples[name]) for name in names}
        seen, counts = np.unique(np.concatenate([*texts.values(), np.zeros(0, np.uint32)]), return_counts=True)
        letters = LETTERS[seen]
        common = seen[letters][np.argsort(-counts[letters], kind="stable")][:CLASSES - 2]
        classes = np.where(LETTERS, 1, 0).astype(np.uint8)  # 0: no letter, 1: a rare one
        classes[common] = np.arange(2, len(common) + 2)
        tables, roots, offset = [], [], 0
        for name in names:
            moves = suffix_automaton(_words(classes[texts[name]]).tolist())
            restart = np.full(CLASSES, 1, np.int64)  # a character the language lacks is a phrase of its own
            for code, state in moves[0].items():
                restart[code] = 2 * state * CLASSES + 1
            table = np.tile(restart, (len(moves), 1))
            for row, move in zip(table, moves):
                row[list(move)] = [2 * state * CLASSES for state in move.values()]
            tables.append((table + 2 * offset).ravel())
            roots.append(offset)
            offset += table.size
        bits = np.log2([max(len(texts[name]), 2) for name in names])
        kind = np.int32 if 2 * offset < 2**31 else np.int64
        return cls(names, classes, np.concatenate([*tables, np.zeros(0, int)]).astype(kind), np.array(roots, np.int64), bits)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases each language needs for each text of character classes."""
        sizes = np.array([len(t) for t in texts])
        cuts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), cuts)
        inside = (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * STRETCH
        starts = np.repeat(np.cumsum(sizes) - sizes, cuts) + inside
        lengths = np.minimum(np.repeat(sizes, cuts) - inside, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        starts, falling = starts[order], -lengths[order]
        flat = np.concatenate(texts)
        state = np.repeat(self.roots[:, None], len(starts), axis=1)
        ended = np.ones(state.shape, np.int32)  # the last phrase ends with the stretch
        for step in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(falling, -step))  # stretches longer than step come first
            moved = self.table.take(state[:, :live] + flat[starts[:live] + step])
            ended[:, :live] += moved & 1
            np.right_shift(moved, 1, out=state[:, :live], casting="unsafe")
        out = np.zeros((len(self.names), len(texts)), np.int64)
        for row, counts in zip(out, ended):
            np.add.at(row, owner[order], counts)
        return out

    def judge(self, texts: list[str | None]) -> list[dict]:
        """Language, score and mean phrase length of each text."""
        answers = [{"lang": UNDETERMINED, "score": 0.0, "phrase_chars": 0.0} for _ in texts]
        some = [i for i, t in enumerate(texts) if t and self.names and any(map(str.isalpha, t))]
        at = 0
        while at < len(some):
            part, chars = [], 0
            while at < len(some) and chars < _AT_ONCE:
                part.append((some[at], _words(self.classes[_codes(texts[some[at]])])))
                chars += len(part[-1][1])
                at += 1
            phrases = self.phrases([codes for _, codes in part])
            cost = phrases * self.bits[:, None]
            best = cost.argmin(axis=0)
            excess = np.minimum(cost - cost.min(axis=0), 1000)
            score = 1 / np.exp2(-excess).sum(axis=0)
            for (i, codes), k, s, n in zip(part, best, score, phrases.T):
                answers[i] = {"lang": self.names[k], "score": float(s), "phrase_chars": len(codes) / float(n[k])}
        return answers


def _codes(text: str) -> np.ndarray:
    """Code points in lower case."""
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


def _words(classes: np.ndarray) -> np.ndarray:
    """Each run of characters that are no letters as one: digits and signs
    name no language."""
    return classes[(classes != 0) | np.r_[True, classes[:-1] != 0]]


def labelled_samples(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> dict[str, str]:
    """Up to SAMPLE_CHARS characters of up to SAMPLE_DOCUMENTS documents per
    label, chosen by a hash of their key; rows without key, text or label are
    left out.  Only the chosen documents' texts are read."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (docs.where(docs[label].isNotNull() & docs[text].isNotNull())
              .select(F.col(key).alias("id"), F.col(label).alias("label"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCUMENTS)
              .select("id", "label"))
    ids = [r["id"] for r in chosen.select("id").distinct().collect()]  # at most SAMPLE_DOCUMENTS a label
    each = SAMPLE_CHARS // 20
    rows = (docs.where(docs[key].isin(ids) & docs[label].isNotNull() & docs[text].isNotNull())
            .groupBy(F.col(label).alias("label"), F.col(key).alias("id"))  # an id may repeat
            .agg(F.min(F.substring(text, 1, each)).alias("part")).collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["label"], str(r["id"]), r["part"])):
        samples.setdefault(row["label"], []).append(row["part"])
    return {name: "\n".join(parts)[:SAMPLE_CHARS] for name, parts in samples.items()}


def language(model: LanguageModel, docs: DataFrame, text: str = "text") -> Column:
    """(lang, score, phrase_chars) of a text column.

    ``score``, from 0 to 1, is the weight of the language if each bit saved
    halves a rival's; ``phrase_chars`` is the mean phrase length, low for text
    in no known language.  Null texts and texts without a letter are "und".
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by SAMPLE_CHARS a language

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.judge(texts.to_pylist()), _ARROW)

    return judged(docs[text])
