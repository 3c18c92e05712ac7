"""Generic DataFrame operators that do not depend on the employee schema."""
