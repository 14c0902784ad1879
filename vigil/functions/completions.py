"""Text of stored model responses.

Two response shapes are understood: an object with
``choices[0].message.content`` and an array with ``[0].generated_text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.functions.text import ustrip


def completion_text(body: Column, parsed: Column | None = None) -> Column:
    """The stripped generated text, or NULL when there is none.  ``parsed``
    is the body already parsed (see ``jsonv.with_parsed``)."""
    v = parsed if parsed is not None else jsonv.parse(body)
    c = F.when(jsonv.is_object(v, body), F.try_variant_get(v, "$.choices[0].message.content", "variant")) \
        .when(jsonv.is_array(v, body), F.try_variant_get(v, "$[0].generated_text", "variant"))
    text = F.when(jsonv.kind(c) == "STRING", ustrip(F.try_variant_get(c, "$", "string")))
    return F.when(text != "", text)
