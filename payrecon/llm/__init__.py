"""Training-data preparation: cleaning, scoring, matching, mixing and
tokenizing text corpora.  Nothing else in the library imports this package."""
