"""Generic DataFrame operators, independent of the book data model."""
