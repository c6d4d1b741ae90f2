"""Clean documents line by line, then reject those that lose too much text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm.storage import read_table
from cartwheel.llm.words import blocks, span_hash, word_hashes, words

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Punctuation rule: signs that prose hardly uses, after or instead of words, and shouting.
NOISE = re.compile(r"[#*$%&|<>{}\\~^=_]|!!|\?\?")
#: Navigation rule: what separates the entries of a menu or a table row.
SEPARATORS = frozenset({"|", "»", "›", "•", "·", ">", "/", "::"})
#: Boilerplate rule: phrases of notices that belong to a site and not to a text, in English, French, German and Spanish.
#: A sentence that only mentions one is prose, so the phrase must make up a third of the sentence's words.
NOTICE = re.compile(
    r"(?<!\w)(?:(?:accept|manage|use of|about|uses?|accepter les|utilise des|verwendet|aceptar|utiliza) cookies|cookie (?:policy|settings)"
    r"|all rights reserved|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados"
    r"|privacy policy|politique de confidentialité|datenschutzerklärung|política de privacidad"
    r"|terms of (?:service|use)|conditions d['’]utilisation|nutzungsbedingungen|términos de uso|mentions légales|aviso legal"
    r"|(?:enable|activate|activez|aktivieren sie|active) javascript|javascript is disabled"
    r"|(?:subscribe to|sign up for) (?:our|the) newsletter|lorem ipsum|copyright (?:\(c\)|©|\d{4})|© ?\d{4})(?!\w)"
)
#: The same for sentences that put a work under a licence. These are notices as a whole.
LICENSED = re.compile(
    r"(?:(?:this|the|these|all) [\w-]+ (?:is|are) )?(?:licensed|released|distributed|published|available) under (?:an? |the )?"
    r".*(?:licen[cs]e|\bcc[ -]by|\bgpl|public domain)"
    r"|(?:ce(?:tte)? [\w-]+ est )?(?:publiée?|distribuée?|diffusée?|disponible) sous (?:la )?licence\b"
    r"|(?:diese[rs]? [\w-]+ (?:ist|steht|wird) )?(?:lizenziert|veröffentlicht)? ?unter (?:der |einer )?.*lizenz\b"
    r"|(?:est[ea] [\w-]+ está )?(?:publicad[oa]|distribuid[oa]|disponible)? ?bajo (?:la |una )?licencia\b"
)
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def notice_words(line: str) -> int:
    """Words of the sentences of a line that are notices."""
    total = 0
    for sentence in SENTENCE_END.split(line.lower().strip()):
        size = len(WORD.findall(sentence))
        held = sum(len(WORD.findall(m[0])) for m in NOTICE.finditer(sentence))
        if 3 * held >= size or LICENSED.match(sentence):
            total += size
    return total


def line_fault(line: str) -> str | None:
    """The rule that a line fails: ``punctuation``, ``navigation`` or ``boilerplate``; None for a good line.

    A line is boilerplate if notices make up half of its words or more, however long it is.
    """
    found = WORD.findall(line)
    if not found:
        return None
    if sum(w in SEPARATORS for w in found) * 5 >= len(found):
        return "navigation"
    if len(NOISE.findall(line)) * 4 >= len(found):
        return "punctuation"
    if len(found) >= 8 and sum(a == b for a, b in zip(found, found[1:])) * 3 >= len(found):
        return "punctuation"
    return "boilerplate" if 2 * notice_words(line) >= len(found) else None


def word_statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: its words, their code points, and the words in 3-word windows that occur twice or more."""
    out = []
    for block in blocks(column):
        found = words(block)
        owner, n = found.text_of(), len(found.start)
        letters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
        chars = np.bincount(owner, letters[found.end] - letters[found.start], len(block)).astype(np.int64)
        start = np.flatnonzero(owner[2:] == owner[:-2]) if n > 2 else np.zeros(0, np.int64)
        keys = span_hash(word_hashes(block, found), start, start + 3)
        order = np.lexsort((keys, owner[start]))
        text, keys = owner[start][order], keys[order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])
        hit = start[order][same[1:] | same[:-1]]
        covered = np.zeros(n, bool)
        for step in range(3):
            covered[hit + step] = True
        out.append((np.diff(found.first), chars, np.bincount(owner[covered], minlength=len(block))))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def clean_lines(
    docs: DataFrame, most_lost: float = 0.3, fewest_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove lines that fail a rule, and judge whether enough of each document is left.

    A document is kept unless it has fewer than ``fewest_words`` words, more
    than half of its words lie in repeated 3-word windows, or its failed lines
    held more than ``most_lost`` of its words.

    Returns one row per row of ``docs``: the id column, ``text`` (the good lines),
    ``kept``, ``base_failed`` (the first two reasons), ``lost_words``,
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (signs
    of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words in repeated windows). A null text has
    no words and is rejected; null and repeated ids are judged like others.
    """
    numbers = ["lost_words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = StructType([docs.select(F.col(id_col).alias("id")).schema["id"]]).add("text", "string")
    for name in numbers:
        schema = schema.add(name, "long")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                lines, good, seen, lost, twice = text.split("\n"), [], set(), 0, 0
                for line in lines:
                    if not line.strip(BLANKS):
                        good.append(line)
                        continue
                    twice += line in seen
                    seen.add(line)
                    if line_fault(line):
                        lost += len(WORD.findall(line))
                    else:
                        good.append(line)
                rows.append(("\n".join(good), lost, sum(map(text.count, "#*$%&|<>")), twice))
            texts, lost, symbols, twice = zip(*rows) if rows else ((),) * 4
            n, chars, repeated = word_statistics(batch.column("text"))
            columns = [pa.array(texts, pa.string()), *(pa.array(c, pa.int64()) for c in (lost, n, chars, symbols, twice, repeated))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=schema.names)

    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(clean, schema)
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & (F.col("lost_words") <= most_lost * F.col("n_words"))
    return judged.select(F.col("id").alias(id_col), "text", kept.alias("kept"), failed.alias("base_failed"), *numbers)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the line rules for every document."""
    return clean_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
