"""Class-based bigram language model: exchange clustering, smoothed perplexity.

Every word falls into a class; a text's probability is the product of class
transitions and of word emissions within the class.  The most frequent words are
first moved between classes one by one, while all others move in groups by their
ending.  From there, rounds over the whole vocabulary move each word to its best
class, until the likelihood of the training bigrams stops growing.  Words, their
counts and classes stay a distributed table.  Tasks look up frequent words in a
bounded part of it and join only the rare rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import CACHE_ENTRIES, map_texts, rows_with_text, stored, word_places, words

#: Groups of words by ending; the group is the low bits of a word's token number.
GROUPS = 64
#: Words that move one by one before the rounds over all words, and most words that each task holds.
CLUSTERED, FREQUENT = 1_024, 1 << 21
CLASSES = 64
#: Rounds go on while each adds this much to the log likelihood of a training word.
LEAST_GAIN = 0.02
#: Words of text whose neighbours are counted at a time.
BLOCK = 1 << 21
#: Ends each text; not a word, since it is a blank.
END = b"\n"


def token_numbers(found: list[bytes]) -> np.ndarray:
    """Number of each word: 58 hash bits and the ending's group."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    endings = np.fromiter((xxhash.xxh32_intdigest(w[-3:]) for w in found), np.int64, len(found))
    return (hashes >> np.uint64(1)).astype(np.int64) // GROUPS * GROUPS + endings % GROUPS


class TokenIds(dict):
    """Token number of each word that is looked up."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int(token_numbers([word])[0])
        return value


def _number_texts(docs: DataFrame, text: str) -> DataFrame:
    """Blocks of running text: the token numbers of a block's words, and the text as places in them.

    Each text ends with an end, whose place is 0.  All later steps read the stored
    blocks, so texts are split into words once.
    """
    def run(batches):
        numbers, parts, size = {END: 0}, [], 0

        def block():
            tokens = token_numbers(list(numbers))
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (tokens, np.concatenate(parts))],
                                              names=["tokens", "places"])

        for batch in batches:
            for body in batch.column(0):
                found = [*words(body.as_py() or b""), END]
                for word in set(found).difference(numbers):
                    numbers[word] = len(numbers)
                parts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                size += len(found)
                if size >= BLOCK or len(numbers) >= CACHE_ENTRIES:
                    yield block()
                    numbers, parts, size = {END: 0}, [], 0
        if parts:
            yield block()

    return stored(docs.select(F.col(text).cast("binary").alias("body")).mapInArrow(run, "tokens binary, places binary"), "texts")


def _blocks(batches):
    """Token numbers and places of each block."""
    for batch in batches:
        for tokens, places in zip(batch.column("tokens"), batch.column("places")):
            yield np.frombuffer(tokens.as_buffer(), np.int64), np.frombuffer(places.as_buffer(), np.int32)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Count of every token number; each block sums its own words first."""
    def run(batches):
        for tokens, places in _blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(np.bincount(places, minlength=len(tokens)))],
                                             names=["token", "n"])

    found = texts.mapInArrow(run, "token long, n long").where("n > 0")
    return found.groupBy("token").agg(F.sum("n").alias("n"))


def _slots(tokens: np.ndarray, known: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Slot of each token: its own if clustered, else that of its ending's group."""
    at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
    own = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
    return np.where(own, numbers[at] if len(known) else 0, tokens % GROUPS)


def _slot_bigrams(texts: DataFrame, known: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How often each slot follows each other slot; a text starts after an end."""
    size = GROUPS + len(known)

    def run(batches):
        total = np.zeros(size * size, np.int64)
        for tokens, places in _blocks(batches):
            slot = _slots(tokens, known, numbers)[np.append(0, places)]
            total += np.bincount(slot[:-1] * size + slot[1:], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    found = (texts.mapInArrow(run, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(size * size)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def h(x):
    """x log x, the term by which counts enter the likelihood."""
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(bigrams: np.ndarray, classes: int, passes: int = 8) -> np.ndarray:
    """Assign slots to classes so that the class bigram likelihood is locally largest.

    Each pass takes every slot out of its class and puts it where the likelihood
    gains most; it ends early when nothing moves.
    """
    weight = bigrams.sum(0) + bigrams.sum(1)
    member = np.empty(len(bigrams), np.int64)
    member[np.argsort(-weight, kind="stable")] = np.arange(len(bigrams)) % classes
    one_hot = np.eye(classes)[member]
    after, before = bigrams @ one_hot, bigrams.T @ one_hot
    table = one_hot.T @ after
    for _ in range(passes):
        moved = 0
        for w in np.argsort(-weight, kind="stable"):
            if not weight[w]:
                continue
            old, own = member[w], bigrams[w, w]
            follow, lead = after[w].copy(), before[w].copy()
            follow[old] -= own
            lead[old] -= own
            table[old] -= follow
            table[:, old] -= lead
            table[old, old] -= own
            rows, columns = table.sum(1), table.sum(0)
            down, across = h(table + follow) - h(table), h(table + lead[:, None]) - h(table)
            corner = np.diag(table)
            gain = (down.sum(1) - np.diag(down) + across.sum(0) - np.diag(across)
                    + h(corner + follow + lead + own) - h(corner)
                    - h(rows + follow.sum() + own) + h(rows) - h(columns + lead.sum() + own) + h(columns))
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += follow
            table[:, new] += lead
            table[new, new] += own
            if new != old:
                moved += 1
                member[w] = new
                after[:, old] -= bigrams[:, w]
                after[:, new] += bigrams[:, w]
                before[:, old] -= bigrams[w]
                before[:, new] += bigrams[w]
        if not moved:
            break
    return member


def _located(batches, table: np.ndarray):
    """Each block's token numbers, their places in ``table`` (-1: not there) and its text, with an end in front."""
    for tokens, places in _blocks(batches):
        yield tokens, _find(tokens, table), np.append(np.int32(0), places)


def _find(tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each token in a sorted table, -1 for those that are not there."""
    at = np.minimum(np.searchsorted(table, tokens), max(len(table) - 1, 0))
    return np.where(table[at] == tokens, at, -1) if len(table) else np.full(len(tokens), -1)


def _rare_neighbours(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """A row for each place where a word outside ``frequent`` follows (side 0) or precedes (1) a word."""
    def run(batches):
        for tokens, at, body in _located(batches, frequent):
            for side, (word, other) in enumerate(((body[:-1], body[1:]), (body[1:], body[:-1]))):
                rare = at[other] < 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens[other[rare]]), pa.array(tokens[word[rare]]),
                     pa.array(np.full(rare.sum(), side, np.int32))], names=["other", "token", "side"])

    return texts.mapInArrow(run, "other long, token long, side int")


def _lists(cells: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
    offsets = pa.array(np.append(starts, len(cells)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(x.astype(t))) for x, t in ((cells, np.int32), (counts, np.int64))]


def _frequent_neighbours(texts: DataFrame, frequent: np.ndarray, kinds: np.ndarray, classes: int) -> DataFrame:
    """How often frequent words of each class follow (cells from 0) or precede (from ``classes``) each word."""
    def run(batches):
        for tokens, at, body in _located(batches, frequent):
            kind = np.where(at < 0, -1, kinds[at] if len(kinds) else -1)
            # Cell numbers of all but huge texts fit into 32 bits, which sort several times faster than 64.
            number = np.uint32 if len(tokens) * 2 * classes < 1 << 32 else np.uint64
            first, second = body[:-1].astype(number), body[1:].astype(number)
            after, before = kind[second], kind[first]
            cell, count = np.unique(np.concatenate([
                (first * number(2 * classes) + after.astype(number))[after >= 0],
                (second * number(2 * classes) + (classes + before).astype(number))[before >= 0]]), return_counts=True)
            word, starts = np.unique(cell // (2 * classes), return_index=True)
            for i in range(0, len(word), 20_000):
                stop = starts[i + 20_000] if i + 20_000 < len(word) else len(cell)
                part = slice(starts[i], stop)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens[word[i:i + 20_000]]),
                     *_lists(cell[part] % (2 * classes), count[part], starts[i:i + 20_000] - starts[i])],
                    names=["token", "cells", "counts"])

    return texts.mapInArrow(run, "token long, cells array<int>, counts array<bigint>")


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, cell and count of everything in the batch's lists."""
    cells, counts = batch.column("cells"), batch.column("counts")
    return (np.repeat(np.arange(len(batch)), np.diff(cells.offsets.to_numpy())),
            cells.flatten().to_numpy(), counts.flatten().to_numpy())


def _neighbour_classes(near: DataFrame, links: DataFrame, state: DataFrame, classes: int) -> DataFrame:
    """Every word with its class and how often words of each class, frequent or rare, stand next to it."""
    none = F.array().cast("array<int>"), F.array().cast("array<bigint>")
    rows = near.select("token", F.lit(-1).alias("kind"), "cells", "counts").unionAll(
        links.join(state.select(F.col("token").alias("other"), F.col("kind").alias("near")), "other").select(
            "token", F.lit(-1), F.array(F.col("near") + F.col("side") * classes), F.array(F.lit(1).cast("long")))
    ).unionAll(state.select("token", "kind", *none))

    def merge(batches):
        def merged(table):
            token, starts = np.unique(table["token"].to_numpy(), return_index=True)
            kind = np.maximum.reduceat(table["kind"].to_numpy(), starts)
            row, cell, count = _flat(table)
            word = np.searchsorted(starts, row, "right") - 1
            total = np.bincount(word * 2 * classes + cell, count, len(token) * 2 * classes).astype(np.int64)
            full = np.flatnonzero(total)
            return pa.RecordBatch.from_arrays(
                [pa.array(token), pa.array(kind), *_lists(full % (2 * classes), total[full], np.searchsorted(
                    full, np.arange(len(token)) * 2 * classes))], names=["token", "kind", "cells", "counts"])

        rest = None  # the last word's rows may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            token = batch.column("token").to_numpy()
            last = int(np.searchsorted(token, token[-1]))
            if last:
                yield merged(batch.slice(0, last))
            rest = merged(batch.slice(last))
        if rest is not None:
            yield rest

    return rows.repartition("token").sortWithinPartitions("token").mapInArrow(
        merge, "token long, kind int, cells array<int>, counts array<bigint>")


def _class_bigrams(contexts: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other class."""
    def run(batches):
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            row, cell, count = _flat(batch)
            own = cell < classes
            pair = batch.column("kind").to_numpy()[row[own]] * classes + cell[own]
            total += np.bincount(pair, count[own], len(total)).astype(np.int64)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    found = contexts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(classes * classes)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(classes, classes)


def best_classes(table: np.ndarray, kind: np.ndarray, row: np.ndarray, cell: np.ndarray,
                 count: np.ndarray) -> np.ndarray:
    """The class of each word that makes the class bigrams likeliest while all other words stay.

    ``row``, ``cell`` and ``count`` say how often each class follows (cells from
    0) or precedes (from the number of classes) each word; rows are in order.
    """
    classes, size = len(table), len(kind)
    # One line for each cell: the bigram counts that a word of each class shares there.
    lines = np.concatenate([table.T, table])
    values, which = np.unique(count * (2 * classes) + cell, return_inverse=True)
    line, more = lines[values % (2 * classes)], (values // (2 * classes))[:, None]
    starts = np.searchsorted(row, np.arange(size))
    gain = np.add.reduceat((h(line + more) - h(line))[which], starts)
    old = lines[cell, kind[row]]
    stay = np.add.reduceat(h(old) - h(old - count), starts)
    every = np.arange(size)
    for side, total in ((cell < classes, table.sum(1)), (cell >= classes, table.sum(0))):
        n = np.bincount(row[side], count[side], size)
        gain -= h(total + n[:, None]) - h(total)
        stay -= h(total[kind]) - h(total[kind] - n)
    gain[every, kind] = stay + 1e-9
    return gain.argmax(1)


def _moved(contexts: DataFrame, table: np.ndarray, turns: int, turn: int) -> DataFrame:
    """Count and new class of every word; only each ``turns``-th word may move, other ones in the next turn."""
    classes = len(table)

    def run(batches):
        for whole in batches:
            for start in range(0, len(whole), 1_000):
                batch = whole.slice(start, 1_000)
                row, cell, count = _flat(batch)
                old = batch.column("kind").to_numpy()
                free = batch.column("token").to_numpy() // GROUPS % turns == turn % turns
                kind = np.where(free, best_classes(table, old, row, cell, count), old)
                before = cell >= classes
                n = np.bincount(row[before], count[before], len(batch)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("token"), pa.array(n), pa.array(kind.astype(np.int32))],
                                                 names=["token", "n", "kind"])

    return contexts.mapInArrow(run, "token long, n long, kind int")


def _assign_words(texts: DataFrame, state: DataFrame, least: int, classes: int) -> tuple[DataFrame, np.ndarray]:
    """Move all words between classes until the likelihood stops growing; returns words and class bigrams.

    Words that move at once may spoil each other's choice.  When that lowers the
    likelihood, the round is undone and fewer words move at a time.
    """
    links, best, value, turns, turn = None, None, -np.inf, 1, 0
    while True:
        top = state.where(F.col("n") >= least).select("token", "kind").orderBy("token").toArrow()
        frequent, kinds = top["token"].to_numpy(), top["kind"].to_numpy()
        if links is None:
            links = stored(_rare_neighbours(texts, frequent), "rare_neighbours")
        contexts = stored(_neighbour_classes(_frequent_neighbours(texts, frequent, kinds, classes), links, state, classes), "neighbour_classes")
        table = _class_bigrams(contexts, classes)
        now = (h(table).sum() - h(table.sum(0)).sum() - h(table.sum(1)).sum()) / max(table.sum(), 1)
        gain = now - value
        if gain > 0:
            best, value = (state, table, contexts), now
        if abs(gain) < LEAST_GAIN or not table.any():
            return best[:2]
        if gain < 0:
            turns *= 2
        turn += 1
        state = stored(_moved(best[2], best[1], turns, turn), "word_classes")


@dataclass
class ClassModel:
    """Counts and class tables; ``counts`` stays a distributed table of all words."""

    counts: DataFrame        # token number, count and class of every word
    total: int
    distinct: int
    frequent: np.ndarray     # token numbers of frequent words, sorted
    frequent_counts: np.ndarray
    frequent_kinds: np.ndarray
    transitions: np.ndarray  # log10 probability of a class after another
    discount: float
    class_total: np.ndarray
    unseen: np.ndarray       # count mass of unseen words in each class
    unseen_kinds: np.ndarray  # class of unseen words by their ending's group


def train_class_model(docs: DataFrame, text: str = "text", classes: int = CLASSES) -> ClassModel:
    """Learn word counts, classes and transitions from every text of ``docs``."""
    texts = _number_texts(docs, text)
    counts = stored(_word_counts(texts), "word_counts")
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1)),
        F.count(F.when(F.col("n") == 2, 1))).first()
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT + 1).toArrow()
    # Words seen at least this often fit into the table that each task holds.
    least = top["n"][FREQUENT].as_py() + 1 if len(top) > FREQUENT else 1
    known = np.sort(top["token"].to_numpy()[:CLUSTERED])
    member = exchange_classes(_slot_bigrams(texts, known, GROUPS + np.arange(len(known))), classes)
    first = {int(t): int(k) for t, k in zip(known, member[GROUPS:])}

    def start(batches):
        for batch in batches:
            token = batch.column(0).to_numpy()
            kind = [first.get(t, member[t % GROUPS]) for t in token.tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind, pa.int32())], names=["token", "n", "kind"])

    state = counts.select("token", "n").mapInArrow(start, "token long, n long, kind int")
    state, table = _assign_words(texts, state, least, classes)

    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    class_total = table.sum(0)
    share = (class_total + 1) / (class_total.sum() + classes)
    transitions = np.log10((table + classes * share) / (table.sum(1, keepdims=True) + classes))
    types = np.zeros((GROUPS, classes))
    for group, kind, n in state.groupBy((F.col("token") % GROUPS).alias("g"), "kind").count().collect():
        types[group, kind] = n
    # Scoring always joins the words seen once, about half of all at any size, so that the joined words grow with the
    # texts and don't set in at once when the table is full.
    held = (F.col("n") >= max(least, 2)) | (F.col("token") == TokenIds()[END])
    top = state.where(held).orderBy("token").toArrow()
    return ClassModel(state, total, distinct, top["token"].to_numpy(), top["n"].to_numpy(), top["kind"].to_numpy(),
                      transitions, discount, class_total, discount * types.sum(0) + 1, types.argmax(1))


def score_texts(docs: DataFrame, model: ClassModel, text: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    Returns ``doc`` (a struct of the other input columns), ``n_tokens`` (words
    and one end), ``n_known`` (those seen in training), ``base_score`` (add-one
    unigram model) and ``score`` (class model); unseen words count as one word
    type in either.  Null and empty texts consist of their end.
    """
    m = model
    local = {k: v for k, v in vars(m).items() if k != "counts"}
    base_total = np.log10(m.total + m.distinct + 1)

    def make():
        v = local
        seen = v["frequent"]
        emission = np.log10(v["class_total"] + 1)
        # Rare words have class -1, which has no part in a transition yet.
        transitions = np.pad(v["transitions"], (0, 1))

        def score(texts: list[bytes]) -> list[pa.Array]:
            found, places, starts = word_places(texts)
            distinct = token_numbers(found)
            at = _find(distinct, seen)
            hit = at >= 0
            kinds, base, own = np.full(len(at), -1), np.zeros(len(at)), np.zeros(len(at))
            count, kinds[hit] = v["frequent_counts"][at[hit]], v["frequent_kinds"][at[hit]]
            base[hit] = np.log10(count + 1.0)
            own[hit] = np.log10(count - v["discount"]) - emission[kinds[hit]]
            if not hit[0]:  # nothing was learned: ends have the class of unseen words
                kinds[0] = v["unseen_kinds"][distinct[0] % GROUPS]
                own[0] = np.log10(v["unseen"][kinds[0]]) - emission[kinds[0]]
            kind = np.append(kinds[0], kinds[places])  # an end stands before each text
            sizes = np.diff(starts, append=len(places))
            place = np.flatnonzero(kind[1:] < 0)
            offsets = pa.array(np.searchsorted(place, np.append(starts, len(places))), pa.int32())
            return [pa.array(sizes.astype(np.int64)), pa.array(np.add.reduceat(hit[places].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base[places], starts) - sizes * base_total),
                    pa.array(np.add.reduceat(own[places] + transitions[kind[:-1], kind[1:]], starts)),
                    *[pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (
                        distinct[places[place]], place, kind[place], kind[place + 2])]]
        return score

    first = stored(map_texts(rows_with_text(docs, text, keep_text=False), make,
                             "n_tokens long, n_hot long, base double, total double, token array<bigint>, "
                             "place array<bigint>, before array<bigint>, after array<bigint>"), "scores")
    # Rare words bring their class from the table of all words; neighbours that are rare too meet in their text.
    rare = first.select("row", F.explode(F.arrays_zip("token", "place", "before", "after")).alias("w")).select(
        "row", "w.*").join(m.counts, "token", "left")

    def add(batches):
        v = local
        emission = np.log10(v["class_total"] + 1)
        for batch in batches:
            rows = batch.column(1)
            sizes = np.diff(rows.offsets.to_numpy())
            text = np.repeat(np.arange(len(batch)), sizes)
            place, before, after, token, n, kind = (x.to_numpy(zero_copy_only=False) for x in rows.flatten().flatten())
            known = n > 0
            kind = np.where(known, kind, v["unseen_kinds"][token % GROUPS])
            value = np.log10(np.where(known, n - v["discount"], v["unseen"][kind])) - emission[kind]
            value += np.where(before >= 0, v["transitions"][before, kind], 0)
            value += np.where(after >= 0, v["transitions"][kind, after], 0)
            follows = np.flatnonzero((after[:-1] < 0) & (text[:-1] == text[1:]))
            value[follows] += v["transitions"][kind[follows], kind[follows + 1]]
            sums = [np.bincount(text, x, len(batch)) for x in (known, np.log10(n + 1.0), value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                             names=["row", "seen", "more_base", "more"])

    found = rare.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "place", "before", "after", "token", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("kind", F.lit(0)).alias("kind")))).alias("rare")).mapInArrow(
            add, "row long, seen long, more_base double, more double")
    zero = F.lit(0.0)
    return first.drop("token", "place", "before", "after").join(found, "row", "left").select(
        "doc", "n_tokens", (F.col("n_hot") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("total") + F.coalesce("more", zero)).alias("score"))
