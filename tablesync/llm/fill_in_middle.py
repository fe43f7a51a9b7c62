"""Fill-in-the-middle transformation: documents rearranged so that a model learns to insert text.

A text is cut into units (runs of ASCII letters, and every other character alone) and, at
two places that its id decides, into prefix, middle and suffix. The middle goes to the end.
Texts are cut and put together by Arrow's compute functions, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Share of texts that stay as they are, and of the others that begin with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: Text that is cut at once, in bytes; a longer one is cut alone.
BLOCK_BYTES = 1 << 22
#: A unit in UTF-8. The byte that separates units occurs in no text.
_UNIT, _END = rb"([A-Za-z]+|[\x00-\x7F]|[\xC0-\xF7][\x80-\xBF]*)", b"\xff"


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    first, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        if size and size + length > BLOCK_BYTES:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += length
    yield batch.slice(first)


def _rest(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The texts of a block, cut before the units ``first`` and ``last`` modulo their number plus one."""
    text = batch["text"].cast(pa.large_binary())
    units = pc.split_pattern(pc.replace_substring_regex(text, _UNIT, rb"\1" + _END), _END)
    counts = pc.list_value_length(units).cast(pa.int64())  # one more than units: an empty one ends each list
    cuts = [_rest(batch[name], counts) for name in ("first", "last")]
    cuts = [pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)]

    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pc.subtract(pc.cumulative_sum(counts), counts)
    place = pc.subtract(pa.array(np.arange(len(flat))), starts.take(parents))
    before = [pc.less(place, cut.take(parents)) for cut in cuts]
    roles = {
        "prefix": (before[0], cuts[0]),
        "middle": (pc.and_not(before[1], before[0]), pc.subtract(cuts[1], cuts[0])),
        "suffix": (pc.invert(before[1]), pc.subtract(counts, cuts[1])),
    }
    part = {}
    for role, (mask, sizes) in roles.items():
        bounds = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)]).cast(pa.int32())
        part[role] = pc.binary_join(pa.ListArray.from_arrays(bounds, flat.filter(mask)), pa.scalar(b"", pa.large_binary()))

    def joined(*pieces: str) -> pa.Array:
        found = [part[p] if p in part else pa.scalar(p.encode(), pa.large_binary()) for p in pieces]
        return pc.binary_join_element_wise(*found, pa.scalar(b"", pa.large_binary()))

    forms = {
        "psm": joined(PREFIX, "prefix", SUFFIX, "suffix", MIDDLE, "middle"),
        "spm": joined(SUFFIX, "suffix", PREFIX, "prefix", MIDDLE, "middle"),
    }
    moved = [pc.equal(batch["form"], form) for form in forms]
    output = pc.case_when(pa.StructArray.from_arrays(moved, list(forms)), *forms.values(), text)
    chars = [pc.if_else(pc.equal(batch["form"], "plain"), None, pc.utf8_length(part[p].cast(pa.large_string())).cast(pa.int64())) for p in ("prefix", "middle")]
    columns = [batch["doc_id"], pc.subtract(counts, 1), batch["form"], *chars, output.cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch) if batch.num_rows else ():
            yield _rearranged(block)


def fill_in_middle(
    documents: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """The training text of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row for
    each row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (both
    null for plain texts) and ``output``. The form is 'psm' (prefix, suffix, middle), 'spm'
    (suffix, prefix, middle) or 'plain'. Seed and id alone decide form and cuts, so repeated
    rows give equal results. A missing id counts as an empty one. Null texts are taken as
    empty. Empty texts stay plain, and so do those that contain a marker. A part may be empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, last, plain, suffix_first = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    unfit = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when(unfit | (plain % 100 >= 100 - plain_percent), "plain")
        .when(suffix_first % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    prepared = documents.select("doc_id", text.alias("text"), form.alias("form"), first.alias("first"), last.alias("last"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return prepared.mapInArrow(_transformed, schema)


def original(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    by_prefix = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    by_suffix = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == "psm", by_prefix).when(form == "spm", by_suffix).otherwise(output)


def document_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the training text of every document of a data set."""
    return fill_in_middle(read(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
