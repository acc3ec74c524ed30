"""Scoring of texts by a class-based bigram model, after Brown et al. (1992).

Exchange clustering first groups items, which are the most frequent words and the last two
characters of the others: it moves items between classes as long as that makes the corpus more
likely. Then every other training word joins the class that fits the words before and after it
best, and only words that training texts don't have take the class of their ending. A token's
probability is that of its class after the class before it, times that of the word within its
class. Counts come from all training texts; what is held in memory (item pairs, the counts and
classes of frequent words) has a fixed size, and those of all other words are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import ROW, map_texts, placed, prepare_python, slices, stored, sums, table, with_rows, words

#: Ends each text. No word holds a space.
END = " "
WORD_ITEMS, ENDING_ITEMS, CLASSES, ROUNDS = 800, 200, 40, 6
#: Most frequent words, whose counts and classes are sent to all tasks.
FREQUENT = 200_000


@dataclass
class ClassModel:
    """``item_class[i]`` is the class of item i; ``words`` has one more than each class's words; ``log_step`` and ``log_size`` are log10 of P(class | class before)
    and of the words' denominator in a class. ``frequent`` numbers the frequent words, with their training ``counts`` and
    ``classes`` (and one more for words not in it); ``rare`` is a table of the other training words' ``n`` and ``class``."""

    items: dict[str, int]
    item_class: np.ndarray
    words: np.ndarray
    log_step: np.ndarray
    log_size: np.ndarray
    frequent: dict[str, int]
    counts: np.ndarray
    classes: np.ndarray
    rare: DataFrame
    texts: int
    tokens: int
    distinct: int


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``n`` over all texts, with one ``END`` for each."""
    prepare_python(docs.sparkSession)

    def count(batches):
        for batch in batches:
            for part in slices(batch):
                coded, _ = words(part.column("text"))
                n = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
                yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(n)], names=["word", "n"])
                yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([part.num_rows])], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> dict[str, int]:
    """Words and counts from the most frequent on: as many as fit, cut where counts double by an eighth power."""
    level = F.floor(8 * F.log2("n"))
    left, least = limit, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r.level
    found = counts.filter(level >= least).toArrow() if least is not None else counts.limit(0).toArrow()
    pairs = zip(found["word"].to_pylist(), found["n"].to_pylist())
    return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))


def item_numbers(found: list[str], items: dict[str, int]) -> np.ndarray:
    """The item of each word: its own, that of its ending, or 0."""
    return np.array([items.get(w) or items.get("*" + w[-2:], 0) for w in found], np.int64)


def token_items(coded: pa.DictionaryArray, ends: np.ndarray, items: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The items of all texts' tokens in a row, ``END`` after each text, and where each text's end."""
    own = item_numbers(coded.dictionary.to_pylist(), items)[coded.indices.to_numpy()]
    return np.insert(own, ends[1:], items[END]), ends + np.arange(len(ends))


def count_pairs(docs: DataFrame, items: dict[str, int]) -> np.ndarray:
    """How often each item follows each item over all texts, which begin after an ``END``."""
    size = max(items.values()) + 1

    def count(batches):
        for batch in batches:
            for part in slices(batch):
                own, _ = token_items(*words(part.column("text")), items)
                pairs, n = np.unique(np.concatenate([[items[END]], own[:-1]]) * size + own, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int, rounds: int) -> np.ndarray:
    """A class for each item: each in turn moves to where the class pairs' mutual information is highest."""
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    size = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    own = np.empty(size, np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # of each item: the classes that follow and precede it
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for item in order:
            old, twice = own[item], pairs[item, item]
            out, into = after[item].copy(), before[item].copy()
            out[old] -= twice
            into[old] -= twice
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= twice
            # What changes when the item joins each class: that class's row, column and sums.
            row, column = table + out, table.T + into
            gain = (xlogx(row) - xlogx(table)).sum(1) + (xlogx(column) - xlogx(table.T)).sum(1)
            inner = table.diagonal()
            gain += xlogx(inner + out + into + twice) - xlogx(inner + out) - xlogx(inner + into) + xlogx(inner)
            rows, columns = table.sum(1), table.sum(0)
            gain -= xlogx(rows + out.sum() + twice + into) - xlogx(rows + into)
            gain -= xlogx(columns + into.sum() + twice + out) - xlogx(columns + out)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += out
            table[:, new] += into
            table[new, new] += twice
            if new != old:
                own[item], moved = new, moved + 1
                for near, count in ((after, pairs[:, item]), (before, pairs[item])):
                    near[:, old] -= count
                    near[:, new] += count
        if not moved:
            break
    return own


def log_steps(steps: np.ndarray) -> np.ndarray:
    """log10 of P(class | class before) from the counts of class pairs."""
    share = (steps.sum(0) + 1) / (steps.sum() + CLASSES)
    return np.log10((steps + share) / (steps.sum(1, keepdims=True) + 1))


def count_neighbours(docs: DataFrame, items: dict[str, int], own: np.ndarray, clustered: dict[str, int]) -> DataFrame:
    """``word``, ``near``: how often each class precedes (its number) or follows (``CLASSES`` more) each word not in ``clustered``.

    A word has a row for each slice of text that holds it. ``near`` packs 64-bit integers: ``2 * CLASSES`` times how often, plus the number.
    """

    def count(batches):
        for batch in batches:
            for part in slices(batch):
                coded, ends = words(part.column("text"))
                found = [*coded.dictionary.to_pylist(), END]
                code = np.insert(coded.indices.to_numpy().astype(np.int64), ends[1:], len(found) - 1)
                kind = own[item_numbers(found, items)][code]
                before, after = np.roll(kind, 1), np.roll(kind, -1)  # each text ends with, and so the next one follows, an end
                free = np.array([w not in clustered for w in found])[code]
                code, before, after = code[free], before[free], after[free]
                pairs, n = np.unique(np.concatenate([code * 2 * CLASSES + before, (code * 2 + 1) * CLASSES + after]), return_counts=True)
                code, near = pairs // (2 * CLASSES), pairs % (2 * CLASSES) + n * 2 * CLASSES
                starts = np.flatnonzero(np.diff(code, prepend=-1))
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((np.append(starts, len(code)) * 8).astype(np.int32)),
                                                                                pa.py_buffer(near.astype(np.int64))])
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(code[starts])).cast(pa.string()), packed], names=["word", "near"])

    return docs.select("text").mapInArrow(count, "word string, near binary")


def choose_classes(neighbours: DataFrame, steps: np.ndarray) -> DataFrame:
    """``word``, ``n``, ``class``: the class that makes the word's neighbours and itself most likely."""
    log_step, log_size = log_steps(steps), np.log10(steps.sum(0) + 1)
    fits = np.concatenate([log_step, log_step.T])

    def chosen(found: list[str], near: np.ndarray) -> pa.RecordBatch:
        n = near[:, :CLASSES].sum(1)
        best = (near @ fits - n[:, None] * log_size).argmax(1)
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n.astype(np.int64)), pa.array(best.astype(np.int32))], names=["word", "n", "class"])

    def choose(batches):
        last, last_near = [], np.empty((0, 2 * CLASSES))  # the word whose rows may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            word, near = batch.column("word"), batch.column("near")
            first = np.append(True, pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False))
            row = np.repeat(np.cumsum(first) - 1, pc.binary_length(near).to_numpy() // 8)
            number = np.frombuffer(b"".join(near.to_pylist()), np.int64)
            found = word.filter(pa.array(first)).to_pylist()
            counts = np.bincount(row * 2 * CLASSES + number % (2 * CLASSES), number // (2 * CLASSES), len(found) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            if last == found[:1]:
                counts[0] += last_near[0]
            else:
                found, counts = last + found, np.concatenate([last_near, counts])
            last, last_near = found[-1:], counts[-1:]
            yield chosen(found[:-1], counts[:-1])
        yield chosen(last, last_near)

    return neighbours.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word string, n long, class int")


def classify(docs: DataFrame, model: ClassModel) -> DataFrame:
    """The placed ``docs`` with the column ``text`` replaced by its tokens' classes and counts.

    ``kinds`` has a byte for each token's class, ``END`` last, and ``rare_kinds`` those to put in place of
    some (256 times the token's place, plus the class); ``counted`` is the sum of log10(count + 1).
    """
    items, own, texts = model.items, model.item_class, model.texts
    frequent = docs.sparkSession.sparkContext.broadcast((model.frequent, model.counts, model.classes))

    def measure(found: pa.StringArray) -> list:
        numbers, counts, classes = frequent.value
        coded, ends = words(found)
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        number = np.array([numbers.get(w, -1) for w in distinct], np.int64)
        kind = np.where(number < 0, own[item_numbers(distinct, items)], classes[number]).astype(np.uint8)
        n, rest = counts[number][codes], (number < 0)[codes]
        all_ends = (ends + np.arange(len(ends))).astype(np.int32)
        kinds = np.insert(kind[codes], ends[1:], own[items[END]])
        rare_ends = pa.array(np.concatenate([[0], np.cumsum(rest)])[ends].astype(np.int32))
        place = (np.arange(len(codes)) - np.repeat(ends[:-1], np.diff(ends)))[rest]
        return [pa.array(np.diff(ends) + 1), pa.array(sums((n > 0).astype(np.int64), ends) + (texts > 0)),
                pa.array(sums(np.log10(n + 1.0), ends) + np.log10(texts + 1)),
                pa.BinaryArray.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(all_ends), pa.py_buffer(kinds)]),
                pa.ListArray.from_arrays(rare_ends, coded.filter(pa.array(rest)).cast(pa.string())), pa.ListArray.from_arrays(rare_ends, pa.array(place))]

    measured = stored(map_texts(docs, measure, "n_tokens long, n_known long, counted double, kinds binary, rare array<string>, places array<long>"), "measured")
    rare = measured.select(*ROW, F.explode(F.arrays_zip("rare", "places")).alias("x")).select(*ROW, F.col("x.rare").alias("word"), "x.places")
    rare = rare.join(model.rare, "word").groupBy(*ROW).agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"),
        F.collect_list(256 * F.col("places") + F.col("class")).alias("rare_kinds"))
    return measured.drop("rare", "places").join(rare, ROW, "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
        "counted": F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))}).drop("rare_known", "rare_counted")


def token_classes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """From what ``classify`` gives: the classes of all texts' tokens in a row, and where each text's begin and end."""
    kinds, changed = batch.column("kinds"), batch.column("rare_kinds")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(kinds).to_numpy(), dtype=np.int64)])
    found = np.frombuffer(b"".join(kinds.to_pylist()), np.uint8).astype(np.int64)
    new = pc.list_flatten(changed).to_numpy()
    found[ends[pc.list_parent_indices(changed).to_numpy()] + new // 256] = new % 256
    return found, ends


def count_steps(classified: DataFrame) -> np.ndarray:
    """How often each class follows each class over all texts."""

    def count(batches):
        steps = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            kind, _ = token_classes(batch)
            steps += np.bincount(np.roll(kind, 1) * CLASSES + kind, minlength=len(steps))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(steps))), pa.array(steps)], names=["pair", "n"])

    steps = np.zeros(CLASSES * CLASSES)
    for r in classified.select("kinds", "rare_kinds").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        steps[r.pair] = r.n
    return steps.reshape(CLASSES, CLASSES)


def fit_classes(docs: DataFrame) -> ClassModel:
    """A model that knows the words of the placed ``docs`` and their classes, but not yet how these follow each other."""
    counts = stored(count_words(docs), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(counts, FREQUENT)
    names = [END, *[w for w in list(frequent)[:WORD_ITEMS] if w != END]]
    ending = F.concat(F.lit("*"), F.expr("right(word, 2)"))
    rare = counts.filter(~F.col("word").isin(names)).groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"))
    endings = [r.ending for r in rare.orderBy(F.desc("n"), "ending").limit(ENDING_ITEMS).collect()]
    items = {name: i for i, name in enumerate(names + endings, 1)}
    pairs = count_pairs(docs, items)
    own = exchange(pairs, CLASSES, ROUNDS)
    member = np.eye(CLASSES)[own]
    clustered = {w: int(own[items[w]]) for w in names}
    chosen = choose_classes(count_neighbours(docs, items, own, clustered), member.T @ pairs @ member)
    given = docs.sparkSession.createDataFrame(list(clustered.items()), "word string, class int")
    known = stored(chosen.unionByName(counts.join(F.broadcast(given), "word")), "word-classes")
    is_frequent = F.col("n") >= min(frequent.values(), default=1 << 62)
    found = known.filter(is_frequent).toArrow()
    texts = counts.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sizes = np.ones(CLASSES)
    for r in known.groupBy("class").count().collect():
        sizes[r["class"]] += r["count"]
    return ClassModel(items, own, sizes, np.empty(0), np.empty(0), {w: i for i, w in enumerate(found["word"].to_pylist())},
                       np.append(found["n"].to_numpy(), 0), np.append(found["class"].to_numpy(), 0), known.filter(~is_frequent), texts, tokens, distinct)


def fit_steps(classified: DataFrame, model: ClassModel) -> None:
    """Complete a model of ``fit_classes`` by the same texts, as ``classify`` gives them."""
    steps = count_steps(classified)
    model.log_step, model.log_size = log_steps(steps), np.log10(steps.sum(0) + model.words)


def fit(docs: DataFrame) -> ClassModel:
    """Learn from the column ``text`` of ``docs``. Without rows all words are unknown."""
    docs = placed(docs)
    model = fit_classes(docs)
    fit_steps(classify(with_rows(docs, "text"), model), model)
    return model


def classify_rows(docs: DataFrame, model: ClassModel) -> DataFrame:
    """What ``classify`` gives for ``docs``, with their columns but ``text`` and those that scores replace in ``doc``."""
    others = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    return classify(with_rows(docs, F.struct(*others).alias("doc"), "text"), model)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known`` and log10 probabilities of each text.

    ``base_score`` is that of single tokens with one added to each count, ``score`` the class
    model's. A null text counts as empty: just its end.
    """
    return score_classified(classify_rows(docs, model), model)


def fit_and_score(docs: DataFrame, learned: str) -> tuple[ClassModel, DataFrame]:
    """``fit`` on the rows of ``docs`` whose column ``learned`` is true, and ``score`` of all rows; texts are classified once for both."""
    docs = placed(docs)
    model = fit_classes(docs.filter(learned))
    classified = stored(classify_rows(docs, model), "classified")
    fit_steps(classified.filter(F.col("doc")[learned]), model)
    return model, score_classified(classified, model)


def score_classified(classified: DataFrame, model: ClassModel) -> DataFrame:
    """The scores of ``score`` from what ``classify_rows`` gives."""
    log_step, log_size = model.log_step, model.log_size
    kept = [f for f in classified.schema if f.name in ("doc", "n_tokens", "n_known", "counted")]

    def add(batches):
        for batch in batches:
            kind, ends = token_classes(batch)
            logs = sums(log_step[np.roll(kind, 1), kind] - log_size[kind], ends)
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(logs)], names=[*[f.name for f in kept], "class_part"])

    return classified.mapInArrow(add, T.StructType([*kept, T.StructField("class_part", T.DoubleType())])).select(
        "doc.*", "n_tokens", "n_known",
        (F.col("counted") - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (F.col("counted") + F.col("class_part")).alias("score"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, by a model of the documents that aren't held out (six of seven)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", (~held_out).alias("learned"), "text")
    model, scored = fit_and_score(docs, "learned")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
