-- The stretches of X that males have only once.
SELECT * FROM (VALUES
    ('GRCh37', 0, 10000), ('GRCh37', 2781480, 155701382), ('GRCh37', 156030896, 2 ** 31),
    ('GRCh38', 0, 60000), ('GRCh38', 2699521, 154931043), ('GRCh38', 155260561, 2 ** 31)
) AS stretches(x_release, x_from, x_to)
