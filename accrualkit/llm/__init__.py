"""Text operators for building training corpora: tokenizing, cleaning, de-duplicating and scoring."""
