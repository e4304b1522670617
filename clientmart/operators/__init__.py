"""Generic DataFrame operators that return exact results even under heavy key skew."""
