"""Generic DataFrame -> DataFrame operators; none of them knows the survey."""
