"""SQL text for reading JSON payloads strictly."""

# A number written as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The VARIANT of a text that is one JSON value and nothing else; null for any other text.  The
# parser stops after the first value, so the text is read as the only element of an array.
WHOLE_JSON = ("CASE WHEN is_valid_utf8({0}) THEN get(get(filter(array(try_variant_get("
              "try_parse_json(concat('[', {0}, ']')), '$', 'array<variant>')), a -> size(a) = 1), 0), 0) END")
