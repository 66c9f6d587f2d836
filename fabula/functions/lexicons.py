"""Word lists used by cleaning, sentiment and keyword evidence."""

# The 39 stopwords dropped from the "classical" cleaned text, in alphabetical order.
STOPWORDS = (
    "a about after an and are as at be before by for from has he her his in into is it its "
    "of on over that the their them they this through to under was were while will with"
).split()

# Default sentiment lexicon: 13 positive and 13 negative words.
POSITIVE_WORDS = (
    "beautiful funny great happy joy kind laugh love romantic smile sweet warm wonderful"
).split()
NEGATIVE_WORDS = (
    "blood dark dead death evil fear horror kill monster murder scream terror violent"
).split()

# Cue words per genre for keyword evidence; order matters, the first matches are kept.
GENRE_CUES = {
    "action": "fight chase weapon battle explosion agent war mission hero villain shoot "
              "escape thriller attack".split(),
    "comedy": "funny joke laugh hilarious comic awkward absurd ridiculous mishap prank "
              "wedding date quirky".split(),
    "horror": "killer ghost terror monster evil dark blood demon haunt murder corpse "
              "supernatural scream dead".split(),
    "romance": "love heart relationship affair passion kiss couple marriage wedding "
               "feeling attract desire".split(),
}

# The in-domain labels of the plot corpus.
GENRES = ["Action", "Comedy", "Horror", "Romance"]
