"""Relational building blocks shared by reports and writers."""
