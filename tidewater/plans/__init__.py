"""Table builds and the jobs composed from them."""
