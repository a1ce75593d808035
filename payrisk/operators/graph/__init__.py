"""Graph algorithms on the payment network, implemented as joins and aggregations over pairs."""
