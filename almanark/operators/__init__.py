"""Generic DataFrame operators, parameterised by column and independent of the indicator models."""
