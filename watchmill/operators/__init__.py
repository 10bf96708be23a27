"""Generic DataFrame operators that are independent of the watch list and tolerate data skew."""
