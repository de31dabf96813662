"""Table specs of the banking warehouse and the load plans built from them."""
