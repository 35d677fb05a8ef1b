-- The node table as reloaded from the model store.
SELECT tree, node, depth, size, feature, threshold FROM forest_nodes
