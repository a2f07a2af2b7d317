"""Operators: DataFrame-to-DataFrame steps of the attribution flow."""
