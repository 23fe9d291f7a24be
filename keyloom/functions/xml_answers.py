"""Field extraction from XML responses."""

from __future__ import annotations

import re
from xml.etree.ElementTree import TreeBuilder
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_ANSWER_SCHEMA = pa.struct(
    {
        "well_formed": pa.bool_(),
        "status": pa.string(),
        "score": pa.int32(),
        "check_qty": pa.int32(),
        "failed_qty": pa.int32(),
    }
)


def parse_xml_answer(xml: Column) -> Column:
    """Parse XML into a struct of ``well_formed``, ``status``, ``score``, ``check_qty`` and ``failed_qty``.

    Uses an Arrow UDF because Spark's XPath functions fail the job on a single malformed document and
    reparse the XML for each field. External entities are never fetched. The helpers are nested so they
    are serialized with the UDF and executors do not need this package installed.
    """

    def get_text(element) -> str:
        return "" if element is None else "".join(element.itertext())

    def parse_document(document: str | None) -> dict:
        builder, parser = TreeBuilder(), ParserCreate()
        parser.StartElementHandler = builder.start
        parser.EndElementHandler = builder.end
        parser.CharacterDataHandler = builder.data
        try:
            parser.Parse(document or "", True)
        except ExpatError:
            return {"well_formed": False}
        root = builder.close()
        score = get_text(root.find("score")).strip(" ")
        checks = [get_text(check) for check in root.iterfind("checks/check")]
        return {
            "well_formed": True,
            "status": get_text(root.find("status")).strip(" ") or None,
            "score": int(score) if re.fullmatch("[0-9]{1,9}", score) else None,
            "check_qty": len(checks),
            "failed_qty": checks.count("fail"),
        }

    def parse_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(document) for document in documents.to_pylist()],
            _ANSWER_SCHEMA,
        )

    return F.arrow_udf(parse_batch, from_arrow_type(_ANSWER_SCHEMA))(xml)
