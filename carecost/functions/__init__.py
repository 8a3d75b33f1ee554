"""Column builders used by the operators."""

from carecost.functions.geo import cell_of, haversine_km, neighbour_cells
from carecost.functions.jsontext import parse_json_object, parse_object, repair_json
from carecost.functions.text import join_nonempty, null_if_missing, pad_zip, strip
from carecost.functions.words import expand_words

__all__ = [
    "cell_of", "expand_words", "haversine_km", "join_nonempty",
    "neighbour_cells", "null_if_missing", "pad_zip", "parse_json_object", "parse_object",
    "repair_json", "strip",
]
