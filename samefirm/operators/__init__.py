"""Record linkage steps, each implemented as a DataFrame transformation."""
