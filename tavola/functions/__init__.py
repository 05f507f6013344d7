"""Column expressions: payload decoding, ISO time parsing, UTC calendar parts,
text normalisation and lexicon sentiment. All are built-in Spark functions, so
they run inside whole-stage code generation with no Python in the row path."""
