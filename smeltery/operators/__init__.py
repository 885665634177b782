"""Generic DataFrame operators. Keys, orderings and rules are passed as arguments; there is no business logic here."""
