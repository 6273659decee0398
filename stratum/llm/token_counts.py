"""Exact token counts, and how much of a text fits any budget.

The tokenizer has to split at white space and drop it (checked at the start). A
text's tokens are then its words' tokens in order, which gives the dynamic program over
prefixes: the count at the end of a word is the count at the end of the one before, plus
that word's own. Inside a word the tokenizer counts each prefix, because the end of a word changes how it is cut.
The program's table (``word_ends`` in characters, ``tokens_at``) is stored with the text and answers
how much text fits a budget, to the character, without encoding again. Of all prefixes, it leaves out those that
a longer one equals or beats: one with as many tokens or fewer. Where only one budget is asked for, just the
word in which a text passes it is cut inside, as no other can hold the answer.

A word's counts come from the tokenizer and are kept for the words that follow in the same worker.

Defined cases: null and blank texts have no tokens; special strings inside texts are
treated as the tokenizer does by default; columns named like the results are replaced.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import IS_SPACE, row_ranges, utf8

#: A worker forgets its words' counts when it knows this many.
MOST_WORDS = 1_000_000
#: In words of more characters than this, the tokenizer reads about so many before the end of a prefix.
TAIL = 32
_workers: dict[str, WordCounts] = {}


class WordCounts(dict):
    """Token counts by word (UTF-8 bytes without ASCII white space).

    ``inside`` has the table's entries within each word of several tokens: pairs of 32-bit numbers that say how many
    characters and tokens before the word's end.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" a \n b.c ") != ids("a") + ids("b.c"):
            raise ValueError("the tokenizer keeps white space or joins words across it")
        self.by_merges = json.loads(definition)["model"]["type"] == "BPE"
        self.inside: dict[bytes, bytes] = {}
        self.prefixes: dict[str, int] = {}

    def encoded(self, texts: Sequence[str]) -> Iterator[list[int]]:
        for at in range(0, len(texts), 10_000):
            for encoding in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False):
                yield encoding.ids

    def learn(self, words: set[bytes]) -> None:
        if len(self) + len(self.prefixes) + len(words) > MOST_WORDS:
            for known in (self, self.inside, self.prefixes):
                known.clear()
        new = list(words - self.keys())
        self.update(zip(new, map(len, self.encoded([word.decode() for word in new])), strict=True))

    def learn_inside(self, words: set[bytes]) -> None:
        """Fills ``inside`` for known words of several tokens."""
        several = [(word, word.decode()) for word in words - self.inside.keys()]
        self._learn_short([(word, text) for word, text in several if len(text) <= TAIL])
        for word, text in several:
            if len(text) > TAIL:
                tokens = self._prefixes(text)
                least = np.minimum.accumulate(tokens[::-1])[::-1]
                ends = np.flatnonzero(tokens[:-1] < least[1:]) + 1
                self.inside[word] = np.stack([len(text) - ends, tokens[-1] - tokens[ends - 1]], 1).astype(np.int32).tobytes()

    def _learn_short(self, words: list[tuple[bytes, str]]) -> None:
        """Takes one character after the other from all words. A prefix of one token is the last that can matter."""
        found: dict[bytes, list[int]] = {word: [] for word, _ in words}
        left, known = [(word, text[:-1], self[word]) for word, text in words], self.prefixes
        while left := [(word, text, least) for word, text, least in left if text and least > 1]:
            unknown = list({text for _, text, _ in left} - known.keys())
            known.update(zip(unknown, map(len, self.encoded(unknown)), strict=True))
            for word, text, least in left:
                if known[text] < least:
                    found[word][:0] = (len(word.decode()) - len(text), self[word] - known[text])
            left = [(word, text[:-1], min(least, known[text])) for word, text, least in left]
        self.inside.update((word, np.array(pairs, np.int32).tobytes()) for word, pairs in found.items())

    def _prefixes(self, text: str) -> np.ndarray:
        """The tokens of each prefix of a long word.

        Tokens made by merging stay as they are where each two neighbours would be cut the same way on their own. So a
        prefix has the word's own tokens up to one that also comes first when the rest is encoded from there.
        """
        whole = self.tokenizer.encode(text, add_special_tokens=False)
        starts, stops = np.array(whole.offsets).T
        firm = np.flatnonzero((starts == np.append(0, stops[:-1])) & (stops == np.append(starts[1:], len(text))))
        tokens, left, tail = np.zeros(len(text), np.int64), np.arange(1, len(text) + 1), TAIL if self.by_merges else len(text)
        while len(left):
            place = np.searchsorted(starts[firm], left - tail, "right") - 1
            first = np.where(place >= 0, firm[place], 0) if len(firm) else np.zeros(len(left), np.int64)
            begin = np.where(first > 0, starts[first], 0)
            again = []
            for end, at, ids in zip(left, first, self.encoded([text[a:b] for a, b in zip(begin, left, strict=True)]), strict=True):
                if at and ids[:1] != [whole.ids[at]]:
                    again.append(end)
                tokens[end - 1] = at + len(ids)
            left, tail = np.array(again, np.int64), tail * 4
        return tokens


def _with_cuts_inside(counts: WordCounts, words: list[bytes], each: np.ndarray, rows: np.ndarray, ends: np.ndarray, at: np.ndarray, budget: int | None) -> tuple[np.ndarray, ...]:
    """``rows``, ``ends`` and ``at`` with the entries inside words."""
    several = np.flatnonzero((each > 1) & ((at > budget) & (at - each < budget) if budget is not None else True))
    counts.learn_inside({words[i] for i in several})
    cuts = [counts.inside[words[i]] for i in several]
    sizes = np.fromiter(map(len, cuts), np.int64, len(cuts)) // 8
    characters, tokens = np.frombuffer(b"".join(cuts), np.int32).reshape(-1, 2).T
    place, added = np.repeat(several, sizes), np.zeros(len(words) + 1, np.int64)
    added[several + 1] = sizes
    return rows + np.cumsum(added)[rows], np.insert(ends, place, ends[place] - characters), np.insert(at, place, at[place] - tokens)


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, the number of characters of its row up to its end."""
    space = IS_SPACE[data]
    last = np.ones(len(data), bool)
    last[:-1] = space[1:]
    ends = offsets[1:][np.diff(offsets) > 0]
    last[ends - 1] = True
    at = np.flatnonzero(last & ~space)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    row = np.searchsorted(offsets, at, "right") - 1
    return characters[at + 1] - characters[offsets[row]]


def _count(column: pa.Array, definition: str, budget: int | None = None) -> pa.Array:
    if definition not in _workers:
        _workers.clear()
        _workers[definition] = WordCounts(definition)
    counts = _workers[definition]
    data, offsets = utf8(column)
    done = []
    for first, last in row_ranges(offsets):
        texts = [data[a:b].tobytes().split() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1], strict=True)]
        words = [w for text in texts for w in text]
        counts.learn(set(words))
        each = np.fromiter(map(counts.__getitem__, words), np.int64, len(words))
        rows = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        total = np.concatenate([[0], np.cumsum(each)])
        at = total[1:] - np.repeat(total[rows[:-1]], np.diff(rows))
        ends = _word_ends(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        totals = np.diff(total[rows])
        rows, ends, at = _with_cuts_inside(counts, words, each, rows, ends, at, budget)
        lists = [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(x, pa.int32())) for x in (ends, at)]
        done.append(pa.StructArray.from_arrays([pa.array(totals), *lists], ["n_tokens", "word_ends", "tokens_at"]))
    return pa.concat_arrays(done) if done else pa.array([], pa.struct([("n_tokens", pa.int64()), ("word_ends", pa.list_(pa.int32())), ("tokens_at", pa.list_(pa.int32()))]))


def count_tokens(documents: DataFrame, tokenizer_file: str, text_col: str = "text", budget: int | None = None) -> DataFrame:
    """Adds n_tokens and the prefix table (word_ends, tokens_at) to each row.

    ``tokenizer_file`` is read once here and sent to the workers. With ``budget``, the table is exact for that budget and
    at the ends of words, and much faster to make; without, for every budget.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("n_tokens long, word_ends array<int>, tokens_at array<int>")
    def counted(column: pa.Array) -> pa.Array:
        return _count(column, definition.value, budget)

    named = documents.withColumn("_counted", counted(F.col(text_col)))
    return named.withColumns({name: F.col(f"_counted.{name}") for name in ("n_tokens", "word_ends", "tokens_at")}).drop("_counted")


def characters_within(budget: int) -> Column:
    """From the prefix table: the length of the longest prefix with at most ``budget`` tokens, without white space after it."""
    fits = F.size(F.filter("tokens_at", lambda n: n <= budget))
    return F.when(fits > 0, F.element_at("word_ends", F.greatest(fits, F.lit(1)))).otherwise(0)


def token_report(documents: DataFrame, tokenizer_file: str, budget: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds the budget and how many characters fit it."""
    counted = count_tokens(documents.select(id_col, text_col), tokenizer_file, text_col, budget)
    return counted.select(
        id_col,
        F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > budget).alias("over_limit"),
        characters_within(budget).cast("long").alias("chars_within_limit"),
    )
