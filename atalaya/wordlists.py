"""Small built-in word lists. Editor-maintained lists are stored in the lexicon table."""

# Sentiment words, and negations that flip the polarity of the next word.
POSITIVE_WORDS = tuple(
    "bueno bien excelente mejor progreso esperanza paz desarrollo correcto apoyo gracias".split()
)
NEGATIVE_WORDS = tuple(
    "malo mal terrible corrupto ladron mentira asco odio mierda desgracia fracaso robo".split()
)
NEGATIONS = tuple("no nunca jamás ningún nada".split())

# Terms that label an opponent a terrorist or subversive ("terruqueo"), grouped with their common spelling variants.
TERRUCO_GROUPS = (
    ("terruco", "terruca", "terrucos", "terrucas"),
    ("senderista", "senderizta"),
    ("comunista", "comunizta", "comnista", "comnizta"),
    ("caviar",),
    ("humalasta", "humalista"),
    ("castrista",),
    ("narcoterror",),
)

# Spanish stop words, excluded from keyword extraction.
STOP_WORDS = tuple(
    "de la el en y a los del se las un por con que para una su al es lo no mas ya le me mi te tu ese esa".split()
)

# Substrings used for language detection: language-specific letters and common space-delimited words.
SPANISH_MARKERS = (
    *"ñ á é í ó ú".split(),
    " año",
    *(
        f" {word} "
        for word in "que los las una por con del para más qué el la de no es".split()
    ),
)
ENGLISH_MARKERS = tuple(
    f" {word} "
    for word in "the and you for that with this are have not your they what".split()
)
