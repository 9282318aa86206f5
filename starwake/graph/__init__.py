"""Graph analytics on repositories, their names and the accounts that star them."""
