"""Train the licence classifier against a corpus's prose, and scan the corpus with it."""

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_sort,
    coalesce,
    get,
    length,
    lit,
    pmod,
    size,
    split,
)

from marketframe.llm.arrays import lengths_to_offsets, parent_indices, to_list_array
from marketframe.llm.batches import (
    Columns,
    map_batches,
    select_id_and_text,
    sanitize_text,
)
from marketframe.llm.licenses.classifier import (
    UNKNOWN_CLASS,
    LicenseClassifier,
    Features,
    fit_classifier,
)
from marketframe.llm.licenses.notices import LICENSE_FAMILIES, LicenseFamily
from marketframe.llm.sampling import sample_documents

# A paragraph ends before a blank line, or with a line that ends a sentence. Other lines run on.
_PARAGRAPH_END = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*+\n))")

_SAMPLED_LINE_CHARS = 2000


def train_license_classifier(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    sample_lines: int = 3000,
    seed: int = 0,
) -> LicenseClassifier:
    """Fit the classifier to the families' notices, and its unknown class to the corpus.

    The sample is one line each, of at most 2,000 characters, from ``sample_lines`` documents drawn
    from the whole corpus. Without documents the unknown class is learned from near misses alone.
    """
    lines = split(sanitize_text(), "\n")
    sample = (
        sample_documents(docs.select("doc_id", "text"), sample_lines, seed)
        .select(lines[pmod("draw", size(lines)).cast("int")].alias("line"))
        .where(length("line") <= _SAMPLED_LINE_CHARS)
    )
    return fit_classifier(families, sorted(sample.toArrow()["line"].to_pylist()), seed)


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Each row's ``doc_id``, its ``notices``, their confirmed ``licenses`` and the surest of those.

    Every paragraph of the whole text is classified, without a shuffle. It is a notice if a family
    has ``min_probability``, and is ``confirmed`` if it also holds ``min_similarity`` of one of that
    family's templates. ``start`` and the exclusive ``end`` count code points.

    ``license`` is "unknown" if no notice is confirmed, as for a null or empty text; of equally sure
    notices the first counts. Repeated rows and null ids come back as they are, and no rows give no
    rows.
    """

    def scan(batch: pa.RecordBatch) -> Columns:
        by_text = [_PARAGRAPH_END.split(text) for text in batch["text"].to_pylist()]
        paragraphs = [paragraph for own in by_text for paragraph in own]
        features = Features.of(
            pa.array(paragraphs, pa.large_string()), classifier.grams
        )
        chances = classifier.probabilities(features)
        best = chances.argmax(axis=1)
        chance = chances.max(axis=1).astype(float)
        found = np.flatnonzero((best != UNKNOWN_CLASS) & (chance >= min_probability))
        similarity = np.array(
            [classifier.similarity(features, at, best[at]) for at in found]
        )

        offsets = lengths_to_offsets([len(own) for own in by_text])
        places = lengths_to_offsets([len(paragraph) + 1 for paragraph in paragraphs])
        origin = places[offsets[parent_indices(offsets)[found]]]
        fields = {
            "family": pa.array(classifier.classes).take(best[found]),
            "start": places[found] - origin,
            "end": places[found + 1] - 1 - origin,
            "probability": chance[found],
            "similarity": similarity,
            "confirmed": similarity >= min_similarity,
        }
        notices = to_list_array(
            pa.record_batch(fields).to_struct_array(), found.searchsorted(offsets)
        )
        return {"doc_id": batch["doc_id"], "notices": notices}

    schema = (
        "doc_id long, notices array<struct<family: string, start: long, end: long, "
        "probability: double, similarity: double, confirmed: boolean>>"
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    place = array_position(confirmed.probability, array_max(confirmed.probability))
    surest = get(confirmed.family, place.cast("int") - 1)
    return map_batches(select_id_and_text(docs), scan, schema).select(
        "doc_id",
        coalesce(surest, lit("unknown")).alias("license"),
        array_sort(array_distinct(confirmed.family)).alias("licenses"),
        "notices",
    )
