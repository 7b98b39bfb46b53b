"""Category, product and brand rankings, overall and by area."""
