"""Packs tokenised documents into as few training sequences of a fixed length as possible.

1. Each text becomes token ids and an end id. Only documents longer than a sequence are cut.
2. The pieces are dealt at random into groups of about ``GROUP``. One task packs a group: the
   longest piece first, each into the sequence that it fills best.
3. While a group has more sequences than its tokens need, a local search moves pieces between
   underfull sequences, exchanges one for one, or two for one. Every step raises the sum of
   squared fills, which drains the emptiest sequences until they vanish.

A group can end with one sequence that isn't full where the whole corpus would have shared it: with
``GROUP`` pieces that is far less than one sequence in a thousand.

The tokenizer has to split at white space and drop it (checked at the start), so a text's ids are its
words' ids in order. A worker keeps the ids of words for the texts that follow.

Defined cases: null and blank texts consist of the end id; repeated rows are packed as often as
they occur; special strings inside texts are treated as the tokenizer does by default.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import utf8
from stratum.session import checkpoint_root

#: Tokens of a sequence.
LENGTH = 2048
#: Pieces that one task packs together.
GROUP = 20_000
#: Ways to give pieces back that the local search looks at in each sequence, and its steps in a group.
RETURNS, SEARCH_STEPS = 24, 5_000
#: A worker forgets its words' ids when it knows this many, and doesn't keep those of longer words (in bytes).
MOST_WORDS, LONG_WORD = 1_000_000, 64
#: Marks that often follow a word.
ENDS = b".,;:!?*%$#&)"
#: Ends in a letter from À to ÿ, in UTF-8.
LATIN_END = re.compile(rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]$")
_workers: dict[str, WordIds] = {}


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) by word (UTF-8 without ASCII white space)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" a \n b.c ") != ids("a") + ids("b.c"):
            raise ValueError("the tokenizer keeps white space or joins words across it")
        self.ends = ENDS if all(ids(word + end) == ids(word) + ids(end) for word in ("ab", "it's", "é", "7") for end in (*map(chr, ENDS), ENDS.decode())) else b""
        # Where words of Latin letters reach the model whole, it can be asked directly, which is faster.
        letters = "".join(c for c in map(chr, range(256)) if c.isalpha() and c.islower())
        seen = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda c: [(c, None)]
        self.seen = {ord(c): "".join(part for part, _ in seen(c)) for c in letters}
        self.plain = all(ids(word) == self._of_model(word) for word in (*letters, letters, letters[::-1], "the", "über", "été"))
        self.caseless = ids(letters[:26].upper()) == ids(letters[:26]) and ids("The Ends") == ids("the ends")

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, (text.lower() if self.caseless else text).split()))

    def _of_model(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.seen))]

    def __missing__(self, word: bytes) -> bytes:
        """Encodes a word. Marks at its end are encoded apart where the tokenizer cuts there, so each word needs it only once."""
        stem = word.rstrip(self.ends)
        if len(stem) < len(word) and (stem[-1:].isalnum() or LATIN_END.search(stem)):
            encoded = self[stem] + self[word[len(stem) :]]
        else:
            text = word.decode()
            latin = self.plain and text.isalpha() and text.islower() and max(text) <= "ÿ"
            encoded = array("I", self._of_model(text) if latin else self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONG_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = encoded
        return encoded


def _cut(column: pa.Array, definition: str, length: int, end_id: int, with_ids: bool) -> pa.Array:
    """For each text its pieces: start, length, ids_crc32 and, if wanted, ids."""
    if definition not in _workers:
        _workers.clear()
        _workers[definition] = WordIds(definition)
    known, end = _workers[definition], np.array([end_id], "<u4").tobytes()
    data, offsets = utf8(column)
    rows, starts, lengths, sums, ids = [0], [], [], [], []
    for first, last in pairwise(offsets.tolist()):
        whole = known.of_text(data[first:last].tobytes()) + end
        for at in range(0, len(whole), 4 * length):
            piece = whole[at : at + 4 * length]
            starts.append(at // 4)
            lengths.append(len(piece) // 4)
            sums.append(zlib.crc32(piece))
            if with_ids:
                ids.append(np.frombuffer(piece, "<u4").astype(np.int32))
        rows.append(len(starts))
    fields = {"start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
    if with_ids:
        fields["ids"] = pa.array(ids, pa.list_(pa.int32()))
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 0, with_ids: bool = False, text_col: str = "text") -> DataFrame:
    """Each document's pieces of at most ``length`` tokens, in place of its text.

    Adds piece (from 0), start (the document's tokens before it), length, ids_crc32 (over the ids as little-endian
    32-bit numbers) and, ``with_ids``, the ids. Columns with these names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    fields = "start:bigint,length:bigint,ids_crc32:bigint" + (",ids:array<int>" if with_ids else "")

    @F.arrow_udf(f"array<struct<{fields}>>")
    def cut(column: pa.Array) -> pa.Array:
        return _cut(column, definition.value, length, end_id, with_ids)

    names = ["start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    others = [F.col(f"`{name}`") for name in documents.columns if name not in (text_col, "piece", *names)]
    pieces = documents.select(*others, F.posexplode(cut(F.col(text_col))).alias("piece", "_piece"))
    return pieces.select("*", *[f"_piece.{name}" for name in names]).drop("_piece")


class Sequences:
    """Sequences being filled with pieces, of which only the lengths matter here."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.members: list[list[int]] = []
        self.fill: list[int] = []

    def best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that still has room for it."""
        room: list[list[int]] = [[] for _ in range(self.capacity + 1)]  # sequences by free space
        some = 0  # bit n is set when a sequence has n tokens of free space
        for piece in sorted(range(len(self.lengths)), key=self.lengths.__getitem__, reverse=True):
            need = self.lengths[piece]
            enough = some >> need
            if enough:
                free = need + (enough & -enough).bit_length() - 1
                into = room[free].pop()
                if not room[free]:
                    some &= ~(1 << free)
            else:
                free, into = self.capacity, len(self.members)
                self.members.append([])
                self.fill.append(0)
            self.members[into].append(piece)
            self.fill[into] += need
            if free > need:
                room[free - need].append(into)
                some |= 1 << free - need

    def needed(self) -> int:
        """A lower bound of the sequences that the pieces need.

        Pieces longer than half a sequence each need their own. For every size k, pieces of at least k can't share one
        with a piece longer than ``capacity`` - k; what doesn't fit beside the other long ones needs more.
        """
        lengths = np.sort(self.lengths)
        before = np.concatenate([[0], np.cumsum(lengths)])
        half = np.searchsorted(lengths, self.capacity // 2, "right")
        k = np.arange(self.capacity // 2 + 1)
        small, alone = np.searchsorted(lengths, k), np.searchsorted(lengths, self.capacity - k, "right")
        spare = (alone - half) * self.capacity - (before[alone] - before[half])
        more = np.maximum(before[half] - before[np.minimum(small, half)] - spare, 0)
        return int((len(lengths) - half + -(-more // self.capacity)).max(initial=0))

    def search(self) -> None:
        """Drains the emptiest sequences into the free space of the others until no step helps or no fewer can do."""
        used, needed, steps = sum(map(bool, self.members)), self.needed(), SEARCH_STEPS
        if used <= needed:
            return
        self.underfull = [i for i, fill in enumerate(self.fill) if fill < self.capacity]
        self.returns, self.sizes = [[]] * len(self.underfull), np.zeros((len(self.underfull), RETURNS), np.int64)
        for row in range(len(self.underfull)):
            self._note(row)
        changed = True
        while changed:
            changed = False
            for donor in sorted(range(len(self.underfull)), key=lambda row: self.fill[self.underfull[row]]):
                while 0 < self.fill[self.underfull[donor]] < self.capacity and steps and self._step(donor):
                    changed, steps = True, steps - 1
                    used -= not self.fill[self.underfull[donor]]
                    if used <= needed:
                        return

    def _note(self, row: int) -> None:
        """What an underfull sequence can give back for a piece: nothing, one of its pieces or two, in different sizes."""
        members = self.members[self.underfull[row]]
        some = list({self.lengths[piece]: piece for piece in members}.values())
        options = [[], *([x] for x in some), *([x, y] for n, x in enumerate(some) for y in some[n + 1 : n + RETURNS])] if members else []
        self.returns[row] = options[:RETURNS]
        self.sizes[row] = self.capacity  # more than any gift: no option
        self.sizes[row, : len(self.returns[row])] = [sum(map(self.lengths.__getitem__, option)) for option in self.returns[row]]

    def _step(self, donor: int) -> bool:
        """The move or exchange that raises the squared fills most; False when none does."""
        fill = np.array([self.fill[i] for i in self.underfull])[:, None]
        free = self.capacity - fill
        free[donor] = 0
        best, step = 0, None
        for given, size in zip(self.returns[donor][1:], self.sizes[donor, 1:].tolist(), strict=False):
            flow = size - self.sizes
            rise = np.where((flow > 0) & (flow <= free), flow * (fill - fill[donor] + flow), 0)
            into, option = divmod(int(rise.argmax()), RETURNS)
            if rise[into, option] > best and len(given) + len(self.returns[into][option]) < 4:
                best, step = rise[into, option], (into, given, self.returns[into][option])
        if step is None:
            return False
        into, given, taken = step
        for source, target, pieces in ((donor, into, given), (into, donor, taken)):
            source, target = self.underfull[source], self.underfull[target]
            for piece in pieces:
                self.members[source].remove(piece)
                self.members[target].append(piece)
                self.fill[source] -= self.lengths[piece]
                self.fill[target] += self.lengths[piece]
        self._note(donor)
        self._note(into)
        return True


def packed(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence (from 0, without gaps) and its place there."""
    sequences = Sequences(lengths, capacity)
    sequences.best_fit()
    sequences.search()
    number, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, members in enumerate(filter(None, sequences.members)):
        at = 0
        for piece in members:
            number[piece], place[piece] = i, at
            at += lengths[piece]
    return number, place


def pack(pieces: DataFrame, capacity: int = LENGTH, length_col: str = "length") -> DataFrame:
    """Adds sequence_id and offset (the tokens before it in its sequence) to pieces of 1 to ``capacity`` tokens."""
    checkpoint_root(pieces.sparkSession)
    # Written once: a row's number, and so its group, is then the same when a lost task runs again.
    rows = pieces.drop("sequence_id", "offset").checkpoint()
    groups = -(-rows.count() // GROUP) or 1
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def one(group: pa.Table) -> pa.Table:
        number, place = packed(group[length_col].to_pylist(), capacity)
        number += group["_group"][0].as_py() * GROUP * 4
        return group.drop_columns("_group").append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(place))

    return grouped.groupBy("_group").applyInArrow(one, rows.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema)


def training_sequences(documents: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 0, text_col: str = "text") -> DataFrame:
    """sequence_id and ids: the packed corpus itself, in sequences of at most ``length`` token ids."""
    pieces = pack(token_pieces(documents.select(text_col), tokenizer_file, length, end_id, True, text_col), length)
    in_order: Column = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda piece: piece["ids"])).alias("ids"))
