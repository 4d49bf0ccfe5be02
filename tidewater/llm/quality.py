"""Line-first quality rules.

Every line is judged alone: by its punctuation, as navigation and as
boilerplate.  Lines that fail are removed, and a document that loses too much
text with them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.shingles import repeats, window_hashes
from tidewater.llm.words import WordTable, byte_slices, mix64, split_words

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# Marks that end a sentence, a list item or a quotation.
END_MARKS = ".!?:;,\"')]}…。！？”’»"
# A line without an end mark is a heading or a menu entry if it has fewer words.
LONG_LINE = 10
# Phrases of page furniture, looked for in lines of fewer than MOST_BOILERPLATE_WORDS words.
BOILERPLATE = (
    "cookie policy", "accept cookies", "use cookies", "privacy policy", "terms of use", "terms of service",
    "all rights reserved", "enable javascript", "sign in", "log in", "subscribe to", "click here", "share this", "lorem ipsum",
    "verwendet cookies", "verwenden cookies", "cookies akzeptieren", "datenschutzerklärung", "nutzungsbedingungen", "alle rechte vorbehalten",
    "newsletter abonnieren", "hier klicken", "jetzt anmelden",
    "utilise des cookies", "utilisons des cookies", "accepter les cookies", "politique de confidentialité", "conditions d'utilisation",
    "tous droits réservés", "cliquez ici", "se connecter", "abonnez-vous",
    "utiliza cookies", "utilizamos cookies", "aceptar cookies", "aceptar las cookies", "política de privacidad", "términos de uso",
    "todos los derechos reservados", "haga clic aquí", "haz clic aquí", "iniciar sesión",
)
MOST_BOILERPLATE_WORDS = 30
# Whole words only: "design in" doesn't hold "sign in".
FURNITURE = r"(?i)(?:^|[^\pL\pN_])(?:" + "|".join(BOILERPLATE) + r")(?:$|[^\pL\pN_])"
# A line fails if more than one word in so many only repeats the word before it.
MOST_STUTTERS = 4
# A document may lose this share of its text.
MOST_LOST_PERCENT = 30
# Base rules: fewest words, and the largest share of words in repeated windows of so many words.
FEWEST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 20, 30, 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def _per_piece(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each piece between two offsets has."""
    before = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets]
    return np.diff(before)


def _has_end_mark(lines: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each line, without white space at its end, closes with an end mark."""
    last = data[np.maximum(offsets[1:] - 1, 0)] if len(data) else np.zeros(len(lines), np.uint8)
    ascii_marks = _table(bytes(c for c in END_MARKS.encode() if c < 128))
    found = ascii_marks[last] & (np.diff(offsets) > 0)
    # Ends in white space or in a character outside ASCII are looked at one by one.
    for i in np.flatnonzero((np.diff(offsets) > 0) & (_table(WHITE)[last] | (last > 127))):
        tail = bytes(data[max(offsets[i], offsets[i + 1] - 64) : offsets[i + 1]])
        if not tail.strip(WHITE):
            tail = bytes(data[offsets[i] : offsets[i + 1]])
        found[i] = tail.rstrip(WHITE).decode("utf-8", "ignore").endswith(tuple(END_MARKS))
    return found


def failed_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every line: whether a rule fails it, its number of words and of symbols."""
    lines = pa.concat_arrays([lines.cast(pa.large_string())])
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1] if len(lines) else np.zeros(1, np.int64)
    data = np.frombuffer(lines.buffers()[2], np.uint8) if len(lines) and lines.buffers()[2] else np.zeros(0, np.uint8)
    white = _table(WHITE)[data]
    begins = ~white
    begins[1:] &= white[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = ~white[first]
    words, symbols = _per_piece(begins, offsets), _per_piece(_table(SYMBOLS)[data], offsets)
    noisy = 2 * np.maximum(symbols, _per_piece(data == ord("!"), offsets)) > words
    unfinished = ~_has_end_mark(lines, data, offsets) & (words < LONG_LINE)
    navigation = 4 * _per_piece(data == ord("|"), offsets) > words
    furniture = pc.match_substring_regex(lines, FURNITURE).to_numpy(zero_copy_only=False)
    failed = noisy | unfinished | navigation | (furniture & (words < MOST_BOILERPLATE_WORDS))
    return failed & (words > 0), words, symbols


def repeated_words(table: WordTable) -> np.ndarray:
    """Per text, its words inside windows that occur more than once in it."""
    owners, n = table.owners, len(table.codes)
    windows = window_hashes(mix64(table.codes.astype(np.uint64) + np.uint64(1)), WINDOW)
    inside = np.flatnonzero(owners[: len(windows)] == owners[n - len(windows) :])
    places, _ = repeats(owners[inside], windows[inside])
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, inside[places], 1)
    np.add.at(edges, inside[places] + WINDOW, -1)
    return np.bincount(owners[np.cumsum(edges[:-1]) > 0], minlength=len(table.starts) - 1)


def judge_texts(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Measures and verdicts of whole texts, and the texts without their failed lines."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    table, n = split_words(texts), len(texts)
    letters = pc.utf8_length(table.vocabulary).to_numpy()[table.codes]
    lists = pc.split_pattern(texts, "\n")
    lines, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    owner = np.repeat(np.arange(n), np.diff(starts))
    failed, words, symbols = failed_lines(lines)
    of_line = np.repeat(np.arange(len(lines)), words)
    stutters = (table.codes[1:] == table.codes[:-1]) & (of_line[1:] == of_line[:-1])
    failed |= MOST_STUTTERS * np.bincount(of_line[1:][stutters], minlength=len(lines)) > words
    worded = np.flatnonzero(words > 0)
    codes = pc.dictionary_encode(lines).indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    places, first = repeats(owner[worded], codes[worded])

    def count(owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owners, weights, minlength=n).astype(np.int64)

    length = pc.binary_length(lines).to_numpy(zero_copy_only=False)
    found = {
        "n_words": table.counts, "word_chars": count(table.owners, letters), "n_symbols": count(owner, symbols),
        "n_dup_lines": count(owner[worded][places]) - count(owner[worded][first]), "n_repeat_words": repeated_words(table),
    }
    found["base_failed"] = (found["n_words"] < FEWEST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
    lost = count(owner[failed], length[failed])
    found["kept"] = ~found["base_failed"] & (100 * lost <= MOST_LOST_PERCENT * count(owner, length))
    found["lines_removed"] = count(owner[failed])
    cleaned = texts
    touched = np.flatnonzero(found["kept"] & (found["lines_removed"] > 0))
    if len(touched):
        whole = texts.to_pylist()
        for i in touched:
            own = whole[i].split("\n")
            whole[i] = "\n".join(line for line, bad in zip(own, failed[starts[i] : starts[i + 1]]) if not bad)
        cleaned = pa.array(whole, pa.large_string())
    return found, cleaned


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``doc_id``, the measures in ``MEASURES``, ``base_failed``, ``kept`` and
    ``lines_removed``.  A null or empty text has no words and fails.  Each row
    is judged alone, so repeated rows get equal verdicts.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found, _ = judge_texts(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    schema = f"doc_id long, {', '.join(f'{m} long' for m in MEASURES)}, base_failed boolean, kept boolean, lines_removed long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; other columns stay as they are.

    ``n_chars``, where there is one, follows the text.  Null and empty texts
    have no words and go.
    """

    @lean
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found, cleaned = judge_texts(part.column("text"))
                columns = dict(zip(part.schema.names, part.columns))
                columns["text"] = cleaned.cast(part.schema.field("text").type)
                if "n_chars" in columns:
                    columns["n_chars"] = pc.utf8_length(cleaned).cast(part.schema.field("n_chars").type)
                yield pa.record_batch(list(columns.values()), list(columns)).filter(pa.array(found["kept"]))

    return documents.mapInArrow(clean, documents.schema)
