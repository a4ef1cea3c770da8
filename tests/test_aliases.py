"""Spellings of one payee share a member."""

from tallyframe.operators.aliases import payee_alias_groups


def test_spellings_share_the_commonest_member(spark):
    payees = ["Лён , ООО", "лен", "лен", " ЛЁН", "ООО Вектор", "Вектор", "Какао", "ООО", " , ИП", "  ", None]
    rows = payee_alias_groups(spark.createDataFrame([(p,) for p in payees], "payee string")).collect()
    assert {(r.payee, r.member, r.rows) for r in rows} == {
        ("Лён , ООО", "лен", 1), ("лен", "лен", 2), (" ЛЁН", "лен", 1), ("ООО Вектор", "ООО Вектор", 1),
        ("Вектор", "Вектор", 1), ("Какао", "Какао", 1), ("ООО", "ООО", 1), (" , ИП", ", ИП", 1)}
