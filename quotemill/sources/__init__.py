"""Everything that touches storage: tables, price files, the landing folder and scratch space."""
