"""See the package docstring of fieldkit."""
