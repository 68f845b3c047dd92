"""Word tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: runs of ASCII punctuation (the 32 characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~)
# or ASCII white space (space, tab, newline, carriage return, vertical tab, form feed).
# In Java regular expressions both \p{Punct} and \s are ASCII-only by default, so no-break
# spaces, dashes outside ASCII and letters of any script stay inside words.
WORD_SEPARATORS = r"[\p{Punct}\s]+"


def words(line: Column, separators: str = WORD_SEPARATORS) -> Column:
    """Lower-cased, non-empty tokens of a line, as an array.

    Lower-casing uses the locale-independent Unicode mapping of the JVM, so 'İ'
    becomes 'i' followed by U+0307.
    """
    tokens = F.split(line, separators)
    return F.transform(F.filter(tokens, lambda t: F.length(t) > 0), lambda t: F.lower(t))
